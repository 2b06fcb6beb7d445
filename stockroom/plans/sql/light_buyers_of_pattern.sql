WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
m AS (SELECT o.customer_id, count(*) AS n FROM l JOIN o ON o.order_id = l.order_id JOIN stock_items si ON si.stock_item_id = l.stock_item_id
  WHERE o.order_date >= DATE '2016-01-01' AND o.order_date < DATE '2017-01-01' AND contains(lower(si.stock_item_name), 'mug') GROUP BY o.customer_id HAVING count(*) >= 1 AND count(*) < 10)
SELECT c.customer_name, c.customer_id, c.phone_number, p.full_name AS primary_person_name
FROM c JOIN m ON m.customer_id = c.customer_id JOIN people p ON p.person_id = c.primary_contact_person_id
