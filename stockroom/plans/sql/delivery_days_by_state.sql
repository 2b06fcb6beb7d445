WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
ci AS (SELECT * FROM cities WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999999'),
inv AS (SELECT DISTINCT * FROM invoices),
t AS (SELECT ci.state_province_id AS state_id, o.order_date, datediff('day', o.order_date, CAST(inv.confirmed_delivery_time AS DATE)) AS term
  FROM inv JOIN o ON o.order_id = inv.order_id JOIN c ON c.customer_id = inv.customer_id JOIN ci ON ci.city_id = c.delivery_city_id)
SELECT state_id, CASE WHEN count(term) > 0 THEN CAST(trunc(sum(term) / count(term)) AS INTEGER) END AS avg_days
FROM t GROUP BY state_id
