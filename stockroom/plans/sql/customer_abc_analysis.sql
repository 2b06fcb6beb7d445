WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
c AS (SELECT DISTINCT customer_id FROM customers),
net AS (SELECT customer_id, coalesce(sum(quantity * unit_price), 0) AS net_amount FROM c LEFT JOIN o USING (customer_id) LEFT JOIN l USING (order_id) GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (ORDER BY net_amount DESC) AS sales_rank, sum(net_amount) OVER () AS total,
  sum(net_amount) OVER (ORDER BY net_amount DESC) AS up_to, sum(net_amount) OVER (PARTITION BY net_amount) AS same FROM net)
SELECT customer_id, net_amount::DECIMAL(38,2) AS net_amount, sales_rank,
  CASE WHEN total > 0 THEN up_to::DOUBLE / total::DOUBLE END AS cumulative_share,
  CASE WHEN total > 0 THEN CASE WHEN (up_to - same) * 100 < total * 80 THEN 'A' WHEN (up_to - same) * 100 < total * 95 THEN 'B' ELSE 'C' END END AS abc_class
FROM ranked
