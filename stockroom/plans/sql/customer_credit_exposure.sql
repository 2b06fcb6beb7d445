WITH c AS (SELECT DISTINCT ON (customer_id) * FROM customers ORDER BY customer_id, valid_from DESC),
i AS (SELECT DISTINCT invoice_id, customer_id FROM invoices WHERE confirmed_delivery_time IS NULL AND NOT is_credit_note),
il AS (SELECT DISTINCT invoice_line_id, invoice_id, extended_price FROM invoice_lines),
x AS (SELECT customer_id, count(DISTINCT invoice_id) AS n, sum(extended_price) AS value FROM i LEFT JOIN il USING (invoice_id) GROUP BY customer_id)
SELECT customer_id, customer_name, is_on_credit_hold, credit_limit, coalesce(n, 0) AS open_invoices,
       coalesce(value, 0) AS exposure, credit_limit - coalesce(value, 0) AS credit_left
FROM c LEFT JOIN x USING (customer_id)
