WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
g AS (SELECT DISTINCT stock_item_id, grp FROM (SELECT stock_item_id, unnest(stock_groups) AS grp FROM stock_items) WHERE grp IS NOT NULL),
uy AS (SELECT l.stock_item_id, CAST(year(o.order_date) AS INTEGER) AS year, sum(l.quantity) AS units FROM l JOIN o ON o.order_id = l.order_id
  JOIN stock_items si ON si.stock_item_id = l.stock_item_id WHERE o.order_date IS NOT NULL GROUP BY 1, 2)
, yt AS (SELECT year, sum(units) AS year_units FROM uy GROUP BY 1),
gy AS (SELECT g.grp AS stock_group, uy.year, sum(uy.units) AS units FROM uy JOIN g ON g.stock_item_id = uy.stock_item_id GROUP BY 1, 2)
SELECT gy.stock_group, gy.year, CAST(gy.units AS BIGINT) AS units, CAST(yt.year_units AS BIGINT) AS year_units,
  CASE WHEN yt.year_units <> 0 THEN CAST(gy.units AS DOUBLE) / CAST(yt.year_units AS DOUBLE) END AS share
FROM gy JOIN yt ON yt.year = gy.year
