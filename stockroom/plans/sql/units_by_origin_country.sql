WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
origin AS (SELECT stock_item_id, CASE WHEN json_valid(custom_fields) THEN CASE WHEN json_type(custom_fields, '$.CountryOfManufacture') = 'VARCHAR' THEN custom_fields ->> '$.CountryOfManufacture' END END AS origin FROM stock_items)
, u AS (SELECT l.stock_item_id, sum(l.quantity) AS q FROM l JOIN o ON o.order_id = l.order_id WHERE o.order_date >= DATE '2015-01-01' AND o.order_date < DATE '2016-01-01' GROUP BY 1)
SELECT origin.origin AS country, CAST(coalesce(sum(u.q), 0) AS BIGINT) AS quantity FROM origin LEFT JOIN u ON u.stock_item_id = origin.stock_item_id
GROUP BY origin.origin
