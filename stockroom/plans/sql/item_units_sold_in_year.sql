WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
SELECT l.stock_item_id, si.stock_item_name, CAST(sum(l.quantity) AS BIGINT) AS total_quantity
FROM l JOIN o ON o.order_id = l.order_id JOIN stock_items si ON si.stock_item_id = l.stock_item_id
WHERE o.order_date >= DATE '2013-01-01' AND o.order_date < DATE '2014-01-01'
GROUP BY l.stock_item_id, si.stock_item_name
