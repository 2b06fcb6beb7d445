SELECT CAST(confirmed_delivery_time AS DATE) AS delivery_date, delivery_method, count(DISTINCT invoice_id) AS delivered
FROM invoices WHERE confirmed_delivery_time IS NOT NULL GROUP BY 1, 2
