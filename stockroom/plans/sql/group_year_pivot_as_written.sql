WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
g AS (SELECT DISTINCT stock_item_id, grp FROM (SELECT stock_item_id, unnest(stock_groups) AS grp FROM stock_items) WHERE grp IS NOT NULL),
uy AS (SELECT l.stock_item_id, CAST(year(o.order_date) AS INTEGER) AS year, sum(l.quantity) AS units FROM l JOIN o ON o.order_id = l.order_id
  JOIN stock_items si ON si.stock_item_id = l.stock_item_id WHERE o.order_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT CAST(sum(units) FILTER (WHERE year = 2013) AS BIGINT) AS y2013, CAST(sum(units) FILTER (WHERE year = 2014) AS BIGINT) AS y2014, CAST(sum(units) FILTER (WHERE year = 2015) AS BIGINT) AS y2015, CAST(sum(units) FILTER (WHERE year = 2016) AS BIGINT) AS y2016 FROM uy)
SELECT DISTINCT g.grp AS stock_group, t.y2013 AS "2013", t.y2014 AS "2014", t.y2015 AS "2015", t.y2016 AS "2016", 0 AS "2017"
FROM g CROSS JOIN t
