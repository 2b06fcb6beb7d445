SELECT p.stock_item_id, si.stock_item_name, CAST(sum(p.ordered_outers) AS BIGINT) AS total_quantity
FROM purchase_order_lines p JOIN stock_items si ON si.stock_item_id = p.stock_item_id
WHERE p.order_date >= DATE '2013-01-01' AND p.order_date < DATE '2014-01-01'
GROUP BY p.stock_item_id, si.stock_item_name
