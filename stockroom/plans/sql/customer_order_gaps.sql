WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
d AS (SELECT DISTINCT o.customer_id, o.order_date FROM o JOIN c ON c.customer_id = o.customer_id WHERE o.order_date IS NOT NULL)
SELECT customer_id, order_date, lag(order_date) OVER w AS previous_order_date,
  CAST(datediff('day', lag(order_date) OVER w, order_date) AS INTEGER) AS gap_days
FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
