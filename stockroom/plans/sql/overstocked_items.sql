WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
sold AS (SELECT l.stock_item_id, sum(l.quantity) AS s FROM l JOIN o ON o.order_id = l.order_id JOIN stock_items si ON si.stock_item_id = l.stock_item_id WHERE o.order_date >= DATE '2015-01-01' AND o.order_date < DATE '2016-01-01' GROUP BY 1),
pur AS (SELECT p.stock_item_id, sum(p.ordered_outers * si.quantity_per_outer) AS s FROM purchase_order_lines p
  JOIN stock_items si ON si.stock_item_id = p.stock_item_id WHERE p.order_date >= DATE '2015-01-01' AND p.order_date < DATE '2016-01-01' GROUP BY 1)
SELECT si.stock_item_id, CAST(coalesce(sold.s, 0) AS BIGINT) AS sold_units, CAST(coalesce(pur.s, 0) AS BIGINT) AS purchased_units
FROM stock_items si LEFT JOIN sold ON sold.stock_item_id = si.stock_item_id LEFT JOIN pur ON pur.stock_item_id = si.stock_item_id
WHERE coalesce(sold.s, 0) < coalesce(pur.s, 0)
