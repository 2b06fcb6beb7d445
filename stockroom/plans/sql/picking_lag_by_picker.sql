WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
x AS (SELECT picked_by_person_id, datediff('day', order_date, CAST(picking_completed_when AS DATE)) AS lag FROM o
  WHERE picked_by_person_id IS NOT NULL AND order_date IS NOT NULL AND picking_completed_when IS NOT NULL)
SELECT x.picked_by_person_id, p.full_name AS picker_name, count(*) AS orders, CAST(trunc(sum(lag) / count(lag)) AS INTEGER) AS avg_lag_days,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM x LEFT JOIN people p ON p.person_id = x.picked_by_person_id GROUP BY 1, 2
