WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1)
SELECT c.customer_id, c.customer_name FROM c
WHERE c.customer_id IN (SELECT customer_id FROM o WHERE order_date < DATE '2016-01-01')
  AND c.customer_id NOT IN (SELECT customer_id FROM o WHERE order_date >= DATE '2016-01-01')
