-- The full state at every month end, compared with the one before.
WITH months AS (
  SELECT m, lead(m) OVER (ORDER BY m) AS next_m
  FROM (SELECT date_trunc('month', last_edited_when) AS m FROM sales_orders UNION SELECT date_trunc('month', last_edited_when) FROM order_lines)),
o AS (SELECT m, order_id, order_date FROM months JOIN sales_orders ON last_edited_when < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT m, next_m, order_id, stock_item_id, quantity, unit_price FROM months JOIN order_lines ON last_edited_when < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, order_line_id ORDER BY last_edited_when DESC) = 1),
known AS (SELECT m, next_m, stock_item_id, date_trunc('month', order_date) AS sales_month, sum(quantity) AS units, coalesce(sum(quantity * unit_price), 0) AS net
  FROM l JOIN o USING (m, order_id) WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT stock_item_id, sales_month::DATE AS sales_month, posted::DATE AS posting_month, sum(units)::BIGINT AS units_change, sum(net)::DECIMAL(38,2) AS net_change
FROM (SELECT stock_item_id, sales_month, m AS posted, units, net FROM known
      UNION ALL SELECT stock_item_id, sales_month, next_m, -units, -net FROM known WHERE next_m IS NOT NULL)
GROUP BY ALL HAVING sum(units) <> 0 OR sum(net) <> 0
