WITH o AS (SELECT DISTINCT ON (order_id) * FROM sales_orders ORDER BY order_id, last_edited_when DESC),
l AS (SELECT DISTINCT ON (order_line_id) * FROM order_lines ORDER BY order_line_id, last_edited_when DESC),
t AS (SELECT order_id, sum(quantity * unit_price) AS total FROM o JOIN l USING (order_id) GROUP BY order_id),
i AS (SELECT DISTINCT invoice_id, order_id FROM invoices WHERE NOT is_credit_note),
il AS (SELECT DISTINCT invoice_line_id, invoice_id, extended_price - tax_amount AS value FROM invoice_lines)
SELECT i.order_id, any_value(t.total) AS ordered_net, count(DISTINCT i.invoice_id) AS invoices,
       coalesce(sum(value), 0) AS invoiced_net, invoiced_net - ordered_net AS difference
FROM i LEFT JOIN il USING (invoice_id) LEFT JOIN t ON t.order_id = i.order_id
GROUP BY i.order_id
