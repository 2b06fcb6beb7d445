WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
lt AS (SELECT order_id, count(*) AS n, sum(quantity) AS u, sum(quantity * unit_price) AS net FROM l GROUP BY order_id)
SELECT c.bill_to_customer_id, CAST(year(o.order_date) AS INTEGER) AS year, h.customer_name AS head_office_name,
  count(DISTINCT o.customer_id) AS customers, count(*) AS orders, CAST(coalesce(sum(lt.net), 0) AS DECIMAL(38,2)) AS net_amount
FROM o JOIN c ON c.customer_id = o.customer_id LEFT JOIN lt ON lt.order_id = o.order_id LEFT JOIN c h ON h.customer_id = c.bill_to_customer_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
