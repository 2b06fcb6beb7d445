WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
g AS (SELECT DISTINCT stock_item_id, grp FROM (SELECT stock_item_id, unnest(stock_groups) AS grp FROM stock_items) WHERE grp IS NOT NULL)
, sold AS (SELECT stock_item_id, sum(quantity) AS s, count(*) AS n FROM l GROUP BY 1),
pur AS (SELECT p.stock_item_id, sum(p.ordered_outers * si.quantity_per_outer) AS s, count(*) AS n FROM purchase_order_lines p JOIN stock_items si ON si.stock_item_id = p.stock_item_id GROUP BY 1)
SELECT g.grp AS group_name, CAST(sum(sold.s) AS BIGINT) AS sold, CAST(sum(pur.s) AS BIGINT) AS purchased,
  CAST(sum(pur.s) - sum(sold.s) AS BIGINT) AS remaining_stock
FROM g LEFT JOIN sold ON sold.stock_item_id = g.stock_item_id LEFT JOIN pur ON pur.stock_item_id = g.stock_item_id
GROUP BY g.grp HAVING sum(sold.n) > 0 AND sum(pur.n) > 0
