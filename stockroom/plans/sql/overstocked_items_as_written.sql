-- All quantities in one list; an item needs some of both kinds.
WITH dated AS (
  SELECT order_id FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1)
  WHERE year(order_date) = 2015),
quantities AS (
  SELECT stock_item_id, quantity AS sold, NULL AS purchased
  FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1) SEMI JOIN dated USING (order_id)
  UNION ALL
  SELECT stock_item_id, NULL, ordered_outers FROM purchase_order_lines WHERE year(order_date) = 2015)
SELECT stock_item_id AS sold_id, sum(sold)::BIGINT AS sold_quantity, stock_item_id AS purchased_id, sum(purchased)::BIGINT AS purchased_quantity
FROM quantities SEMI JOIN stock_items USING (stock_item_id)
GROUP BY stock_item_id
HAVING sum(sold) < sum(purchased)
