WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
lt AS (SELECT order_id, count(*) AS n, sum(quantity) AS u, sum(quantity * unit_price) AS net FROM l GROUP BY order_id)
SELECT o.salesperson_person_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, p.full_name AS salesperson_name,
  count(*) AS orders, CAST(coalesce(sum(lt.n), 0) AS BIGINT) AS lines, CAST(coalesce(sum(lt.u), 0) AS BIGINT) AS units,
  CAST(coalesce(sum(lt.net), 0) AS DECIMAL(38,2)) AS net_amount
FROM o LEFT JOIN lt ON lt.order_id = o.order_id LEFT JOIN people p ON p.person_id = o.salesperson_person_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
