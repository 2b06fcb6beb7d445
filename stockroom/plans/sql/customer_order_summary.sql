WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
lt AS (SELECT order_id, count(*) AS n, sum(quantity) AS u, sum(quantity * unit_price) AS net FROM l GROUP BY order_id)
SELECT c.customer_id, c.customer_name, count(o.order_id) AS orders, CAST(coalesce(sum(lt.n), 0) AS BIGINT) AS lines,
  CAST(coalesce(sum(lt.u), 0) AS BIGINT) AS units, CAST(coalesce(sum(lt.net), 0) AS DECIMAL(38,2)) AS net_amount,
  min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM c LEFT JOIN o ON o.customer_id = c.customer_id LEFT JOIN lt ON lt.order_id = o.order_id
GROUP BY c.customer_id, c.customer_name
