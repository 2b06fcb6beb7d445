WITH o AS (SELECT DISTINCT ON (order_id) * FROM sales_orders ORDER BY order_id, last_edited_when DESC),
l AS (SELECT DISTINCT ON (order_line_id) * FROM order_lines ORDER BY order_line_id, last_edited_when DESC),
held AS (SELECT DISTINCT order_id, stock_item_id AS item FROM l JOIN o USING (order_id) JOIN stock_items USING (stock_item_id)),
n AS (SELECT item, count(*) AS orders FROM held GROUP BY item),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS together FROM held a JOIN held b ON a.order_id = b.order_id AND a.item < b.item GROUP BY ALL)
SELECT item_a, item_b, together AS orders_together, x.orders AS orders_a, y.orders AS orders_b,
       together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (x.orders::DOUBLE * y.orders) AS lift
FROM pairs JOIN n x ON x.item = item_a JOIN n y ON y.item = item_b
