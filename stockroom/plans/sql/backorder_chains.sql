WITH RECURSIVE o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
pred AS (SELECT a.backorder_order_id AS node, min(a.order_id) AS parent FROM o a
  WHERE a.backorder_order_id IS NOT NULL AND a.backorder_order_id <> a.order_id AND a.backorder_order_id IN (SELECT order_id FROM o) GROUP BY 1),
par AS (SELECT o.order_id AS node, pred.parent FROM o LEFT JOIN pred ON pred.node = o.order_id),
walk(node, cur, depth) AS (SELECT node, node, 0 FROM par
  UNION ALL SELECT walk.node, par.parent, walk.depth + 1 FROM walk JOIN par ON par.node = walk.cur
  WHERE par.parent IS NOT NULL AND walk.depth <= (SELECT count(*) FROM par)),
ends AS (SELECT walk.node, walk.cur, walk.depth FROM walk JOIN par ON par.node = walk.cur WHERE par.parent IS NULL)
SELECT par.node AS order_id, ends.cur AS root_order_id, CAST(ends.depth AS INTEGER) AS depth FROM par LEFT JOIN ends ON ends.node = par.node
