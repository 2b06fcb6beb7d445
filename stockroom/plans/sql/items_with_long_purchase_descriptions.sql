SELECT DISTINCT si.stock_item_name FROM stock_items si
WHERE si.stock_item_id IN (SELECT stock_item_id FROM purchase_order_lines WHERE length(rtrim(description, ' ')) >= 10 AND description <> '')
