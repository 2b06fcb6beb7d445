WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
inv AS (SELECT DISTINCT * FROM invoices)
SELECT inv.invoice_id, inv.order_id, o.expected_delivery_date, CAST(inv.confirmed_delivery_time AS DATE) AS delivered_date,
  CAST(datediff('day', o.expected_delivery_date, CAST(inv.confirmed_delivery_time AS DATE)) AS INTEGER) AS days_late
FROM inv JOIN o ON o.order_id = inv.order_id
WHERE inv.confirmed_delivery_time IS NOT NULL AND o.expected_delivery_date IS NOT NULL
  AND CAST(inv.confirmed_delivery_time AS DATE) > o.expected_delivery_date
