WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
SELECT * FROM l WHERE order_id IN (SELECT order_id FROM sales_orders) AND stock_item_id IN (SELECT stock_item_id FROM stock_items)
  AND unit_price IS NOT NULL AND coalesce(length(description), 0) <= 100
