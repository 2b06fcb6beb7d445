WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
SELECT order_line_id, order_id, stock_item_id, 'unknown_order' AS reason FROM l WHERE order_id NOT IN (SELECT order_id FROM sales_orders)
UNION ALL SELECT order_line_id, order_id, stock_item_id, 'unknown_item' FROM l WHERE stock_item_id NOT IN (SELECT stock_item_id FROM stock_items)
UNION ALL SELECT order_line_id, order_id, stock_item_id, 'missing_price' FROM l WHERE unit_price IS NULL
UNION ALL SELECT order_line_id, order_id, stock_item_id, 'long_description' FROM l WHERE length(description) > 100
