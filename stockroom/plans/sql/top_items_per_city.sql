WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
ci AS (SELECT * FROM cities WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999999'),
cnt AS (SELECT c.delivery_city_id AS city_id, l.stock_item_id, count(*) AS sales FROM l JOIN o ON o.order_id = l.order_id
  JOIN c ON c.customer_id = o.customer_id JOIN ci ON ci.city_id = c.delivery_city_id JOIN stock_items si ON si.stock_item_id = l.stock_item_id
  WHERE o.order_date >= DATE '2016-01-01' AND o.order_date < DATE '2017-01-01' GROUP BY 1, 2),
win AS (SELECT city_id, stock_item_id, sales FROM cnt QUALIFY rank() OVER (PARTITION BY city_id ORDER BY sales DESC) = 1)
SELECT city_id, stock_item_id, CAST(sales AS VARCHAR) AS sales FROM win
UNION ALL
SELECT DISTINCT city_id, CAST(NULL AS BIGINT), 'No Sales' FROM ci WHERE city_id NOT IN (SELECT city_id FROM win)
