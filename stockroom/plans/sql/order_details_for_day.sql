WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
ci AS (SELECT * FROM cities WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999999'),
inv AS (SELECT DISTINCT * FROM invoices)
SELECT si.stock_item_name, concat(c.delivery_address_line1, coalesce(c.delivery_address_line2, '')) AS delivery_address,
  ci.state_province_name AS state_name, ci.city_name, co.country_name, c.customer_name, c.phone_number AS customer_phone, l.quantity,
  p.phone_number AS contact_phone
FROM l JOIN o ON o.order_id = l.order_id JOIN stock_items si ON si.stock_item_id = l.stock_item_id
JOIN inv ON inv.order_id = o.order_id JOIN c ON c.customer_id = inv.customer_id JOIN ci ON ci.city_id = c.postal_city_id
JOIN countries co ON co.country_id = ci.country_id JOIN people p ON p.person_id = inv.contact_person_id
WHERE o.order_date = DATE '2014-07-01'
