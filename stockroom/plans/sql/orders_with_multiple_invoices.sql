SELECT order_id FROM invoices GROUP BY order_id HAVING count(DISTINCT invoice_id) >= 2
