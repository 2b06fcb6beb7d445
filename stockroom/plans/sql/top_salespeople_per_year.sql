WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
n AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, o.salesperson_person_id, sum(l.quantity * l.unit_price) AS net
  FROM l JOIN o ON o.order_id = l.order_id WHERE o.order_date IS NOT NULL AND l.unit_price IS NOT NULL GROUP BY 1, 2)
SELECT n.year, n.salesperson_person_id, p.full_name AS salesperson_name, CAST(n.net AS DECIMAL(38,2)) AS net_amount,
  CAST(rank() OVER (PARTITION BY n.year ORDER BY n.net DESC) AS INTEGER) AS sales_rank
FROM n LEFT JOIN people p ON p.person_id = n.salesperson_person_id
QUALIFY sales_rank <= 3
