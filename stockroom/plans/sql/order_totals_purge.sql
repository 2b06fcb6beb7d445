WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
SELECT o.order_id, o.order_date, sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS total, o.customer_id
FROM o JOIN l USING (order_id)
WHERE o.order_date IS NULL OR o.order_date >= DATE '2014-01-01'
GROUP BY ALL
