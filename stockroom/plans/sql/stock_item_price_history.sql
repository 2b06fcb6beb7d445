WITH o AS (SELECT DISTINCT ON (order_id) * FROM sales_orders ORDER BY order_id, last_edited_when DESC),
l AS (SELECT DISTINCT ON (order_line_id) * FROM order_lines ORDER BY order_line_id, last_edited_when DESC)
SELECT l.stock_item_id, date_trunc('month', order_date)::DATE AS month_start, l.unit_price, s.unit_price AS list_price,
       count(*) AS lines, sum(quantity)::BIGINT AS units, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM l JOIN o USING (order_id) JOIN stock_items s ON s.stock_item_id = l.stock_item_id
WHERE l.unit_price IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
