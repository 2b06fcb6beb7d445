WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1)
, v AS (SELECT DISTINCT order_line_id, order_id, last_edited_when FROM order_lines)
SELECT CAST(v.last_edited_when AS DATE) AS arrival_date, count(*) AS versions,
  count(*) FILTER (WHERE o.order_date IS NOT NULL AND v.last_edited_when >= CAST(o.order_date + INTERVAL 30 DAY AS TIMESTAMP)) AS late_versions
FROM v LEFT JOIN o ON o.order_id = v.order_id GROUP BY 1
