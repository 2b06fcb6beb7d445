WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
ci AS (SELECT * FROM cities WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999999')
SELECT ci.state_province_id, CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
  max(ci.state_province_name) AS state_province_name, count(DISTINCT o.order_id) AS orders, CAST(sum(l.quantity) AS BIGINT) AS units,
  CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(38,2)) AS net_amount
FROM l JOIN o ON o.order_id = l.order_id JOIN c ON c.customer_id = o.customer_id JOIN ci ON ci.city_id = c.delivery_city_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
