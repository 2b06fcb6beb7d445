WITH o AS (SELECT DISTINCT ON (order_id) * FROM sales_orders ORDER BY order_id, last_edited_when DESC),
l AS (SELECT DISTINCT ON (order_line_id) * FROM order_lines ORDER BY order_line_id, last_edited_when DESC),
v AS (SELECT DISTINCT customer_id, valid_from, customer_category, delivery_city_id FROM customers),
f AS (
  SELECT order_line_id, quantity, quantity * unit_price AS net, year(order_date)::INT AS year,
    (SELECT max_by({'category': customer_category, 'city': delivery_city_id}, valid_from) FROM v
     WHERE v.customer_id = o.customer_id AND valid_from < o.order_date + INTERVAL 1 DAY) AS buyer, order_date
  FROM l JOIN o USING (order_id) WHERE coalesce(length(description), 0) <= 100),
g AS (
  SELECT quantity, net, year, buyer.category AS customer_category,
    (SELECT max_by(sales_territory, valid_from) FROM cities WHERE city_id = buyer.city
     AND valid_from < order_date + INTERVAL 1 DAY AND valid_to >= order_date + INTERVAL 1 DAY) AS sales_territory
  FROM f)
SELECT (3 - grouping(sales_territory) - grouping(customer_category) - grouping(year))::INT AS level,
       sales_territory, customer_category, year, count(*) AS lines, sum(quantity)::BIGINT AS units, coalesce(sum(net), 0) AS net_amount
FROM g GROUP BY ROLLUP (sales_territory, customer_category, year)
