WITH RECURSIVE c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
par AS (SELECT c.customer_id AS node, CASE WHEN c.bill_to_customer_id <> c.customer_id AND k.customer_id IS NOT NULL THEN c.bill_to_customer_id END AS parent
  FROM c LEFT JOIN c k ON k.customer_id = c.bill_to_customer_id),
walk(node, cur, depth) AS (SELECT node, node, 0 FROM par
  UNION ALL SELECT walk.node, par.parent, walk.depth + 1 FROM walk JOIN par ON par.node = walk.cur
  WHERE par.parent IS NOT NULL AND walk.depth <= (SELECT count(*) FROM par)),
ends AS (SELECT walk.node, walk.cur, walk.depth FROM walk JOIN par ON par.node = walk.cur WHERE par.parent IS NULL)
SELECT par.node AS customer_id, ends.cur AS root_customer_id, CAST(ends.depth AS INTEGER) AS depth FROM par LEFT JOIN ends ON ends.node = par.node
