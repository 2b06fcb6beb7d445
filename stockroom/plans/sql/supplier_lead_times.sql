SELECT p.supplier_id, p.stock_item_id, supplier_name, lead_time_days, count(*) AS lines,
       (sum(last_receipt_date - p.order_date) // count(*))::INT AS avg_days,
       max(last_receipt_date - p.order_date)::INT AS max_days,
       count(*) FILTER (WHERE last_receipt_date > expected_delivery_date) AS late_lines
FROM purchase_order_lines p
JOIN stock_items USING (stock_item_id)
LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
WHERE last_receipt_date IS NOT NULL
GROUP BY ALL
