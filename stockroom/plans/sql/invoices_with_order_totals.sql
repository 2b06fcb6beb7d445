WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
inv AS (SELECT DISTINCT * FROM invoices),
ot AS (SELECT o.order_id, o.order_date, o.customer_id, sum(l.quantity * l.unit_price) AS total FROM o JOIN l ON l.order_id = o.order_id GROUP BY 1, 2, 3)
SELECT inv.*, ot.order_id AS total_order_id, CAST(ot.total AS DECIMAL(38,2)) AS total
FROM inv LEFT JOIN ot ON ot.order_id = inv.order_id
