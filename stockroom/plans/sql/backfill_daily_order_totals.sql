WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
ot AS (SELECT o.order_id, o.order_date, o.customer_id, sum(l.quantity * l.unit_price) AS total FROM o JOIN l ON l.order_id = o.order_id GROUP BY 1, 2, 3)
SELECT order_id, order_date, CAST(trunc(total) AS INTEGER) AS order_total, customer_id FROM ot
WHERE order_date BETWEEN DATE '2014-07-01' AND DATE '2014-07-31'
