SELECT p.supplier_id, CAST(year(p.order_date) AS INTEGER) AS year, s.supplier_name, count(DISTINCT p.purchase_order_id) AS purchase_orders,
  count(*) AS lines, CAST(sum(p.ordered_outers) AS BIGINT) AS ordered_outers, CAST(sum(p.received_outers) AS BIGINT) AS received_outers,
  CAST(sum(p.ordered_outers * si.quantity_per_outer) AS BIGINT) AS ordered_units
FROM purchase_order_lines p JOIN stock_items si ON si.stock_item_id = p.stock_item_id LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
GROUP BY 1, 2, 3
