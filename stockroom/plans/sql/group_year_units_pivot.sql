WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
g AS (SELECT DISTINCT stock_item_id, grp FROM (SELECT stock_item_id, unnest(stock_groups) AS grp FROM stock_items) WHERE grp IS NOT NULL),
uy AS (SELECT l.stock_item_id, CAST(year(o.order_date) AS INTEGER) AS year, sum(l.quantity) AS units FROM l JOIN o ON o.order_id = l.order_id
  JOIN stock_items si ON si.stock_item_id = l.stock_item_id WHERE o.order_date IS NOT NULL GROUP BY 1, 2)
SELECT g.grp AS stock_group, CAST(coalesce(sum(uy.units) FILTER (WHERE uy.year = 2013), 0) AS BIGINT) AS "2013", CAST(coalesce(sum(uy.units) FILTER (WHERE uy.year = 2014), 0) AS BIGINT) AS "2014", CAST(coalesce(sum(uy.units) FILTER (WHERE uy.year = 2015), 0) AS BIGINT) AS "2015", CAST(coalesce(sum(uy.units) FILTER (WHERE uy.year = 2016), 0) AS BIGINT) AS "2016", CAST(coalesce(sum(uy.units) FILTER (WHERE uy.year = 2017), 0) AS BIGINT) AS "2017"
FROM g LEFT JOIN uy ON uy.stock_item_id = g.stock_item_id GROUP BY g.grp
