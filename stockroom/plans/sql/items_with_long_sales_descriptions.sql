WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
SELECT DISTINCT si.stock_item_name FROM stock_items si
WHERE si.stock_item_id IN (SELECT stock_item_id FROM l WHERE length(rtrim(description, ' ')) >= 10 AND description <> '')
