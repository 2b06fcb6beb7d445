WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
SELECT o.order_date, count(DISTINCT o.order_id) AS orders, count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units,
  CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(38,2)) AS net_amount
FROM l JOIN o ON o.order_id = l.order_id WHERE o.order_date IS NOT NULL GROUP BY o.order_date
