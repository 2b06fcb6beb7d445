WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
units AS (
  SELECT i.*,
    coalesce((SELECT sum(received_outers) FROM purchase_order_lines p WHERE p.stock_item_id = i.stock_item_id), 0) * quantity_per_outer
      - coalesce((SELECT sum(quantity) FROM l JOIN o USING (order_id) WHERE l.stock_item_id = i.stock_item_id), 0) AS stock_units,
    coalesce((SELECT sum(greatest(ordered_outers - received_outers, 0)) FROM purchase_order_lines p
      WHERE p.stock_item_id = i.stock_item_id AND NOT is_order_line_finalized), 0) * quantity_per_outer AS on_order_units,
    coalesce((SELECT sum(quantity) FROM l JOIN o USING (order_id) WHERE l.stock_item_id = i.stock_item_id
      AND order_date > DATE '2016-12-31' - 90 AND order_date <= DATE '2016-12-31'), 0) AS demand_units
  FROM stock_items i)
SELECT stock_item_id, supplier_id, stock_units::BIGINT AS stock_units, on_order_units::BIGINT AS on_order_units, demand_units::BIGINT AS demand_units,
  CASE WHEN demand_units * lead_time_days <= (stock_units + on_order_units) * 90 THEN 0
       WHEN quantity_per_outer > 0 THEN ceil(round((demand_units * lead_time_days / 90.0 - stock_units - on_order_units) / quantity_per_outer, 9)) END::BIGINT AS proposed_outers
FROM units
