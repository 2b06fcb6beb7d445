WITH c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
ci AS (SELECT * FROM cities WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999999'),
inv AS (SELECT DISTINCT * FROM invoices),
il AS (SELECT DISTINCT * FROM invoice_lines)
SELECT si.stock_item_id, si.stock_item_name FROM stock_items si
WHERE si.stock_item_id NOT IN (
  SELECT il.stock_item_id FROM il JOIN inv ON inv.invoice_id = il.invoice_id JOIN c ON c.customer_id = inv.customer_id
  JOIN ci ON ci.city_id = c.delivery_city_id
  WHERE inv.invoice_date >= DATE '2014-01-01' AND inv.invoice_date < DATE '2015-01-01' AND lower(rtrim(ci.state_province_name, ' ')) IN ('halvoria', 'brenmark'))
