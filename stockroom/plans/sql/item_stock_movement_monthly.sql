WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
, rec AS (SELECT p.stock_item_id, CAST(date_trunc('month', p.last_receipt_date) AS DATE) AS month_start, sum(p.received_outers * si.quantity_per_outer) AS r
  FROM purchase_order_lines p JOIN stock_items si ON si.stock_item_id = p.stock_item_id WHERE p.last_receipt_date IS NOT NULL GROUP BY 1, 2),
sld AS (SELECT l.stock_item_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, sum(l.quantity) AS s
  FROM l JOIN o ON o.order_id = l.order_id JOIN stock_items si ON si.stock_item_id = l.stock_item_id WHERE o.order_date IS NOT NULL GROUP BY 1, 2),
m AS (SELECT coalesce(rec.stock_item_id, sld.stock_item_id) AS stock_item_id, coalesce(rec.month_start, sld.month_start) AS month_start,
  CAST(coalesce(rec.r, 0) AS BIGINT) AS received_units, CAST(coalesce(sld.s, 0) AS BIGINT) AS sold_units
  FROM rec FULL OUTER JOIN sld ON sld.stock_item_id = rec.stock_item_id AND sld.month_start = rec.month_start)
SELECT stock_item_id, month_start, received_units, sold_units, received_units - sold_units AS net_units,
  CAST(sum(received_units - sold_units) OVER (PARTITION BY stock_item_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM m
