WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
inv AS (SELECT DISTINCT * FROM invoices),
il AS (SELECT DISTINCT * FROM invoice_lines),
ou AS (SELECT order_id, sum(quantity) AS u FROM l GROUP BY 1),
iu AS (SELECT inv.order_id, count(DISTINCT inv.invoice_id) AS n, sum(x.u) AS u FROM inv
  LEFT JOIN (SELECT invoice_id, sum(quantity) AS u FROM il GROUP BY 1) x ON x.invoice_id = inv.invoice_id GROUP BY 1),
r AS (SELECT o.order_id, CAST(coalesce(ou.u, 0) AS BIGINT) AS ordered_units, CAST(coalesce(iu.n, 0) AS BIGINT) AS invoices,
  CAST(coalesce(iu.u, 0) AS BIGINT) AS invoiced_units
  FROM o LEFT JOIN ou ON ou.order_id = o.order_id LEFT JOIN iu ON iu.order_id = o.order_id
  WHERE ou.order_id IS NOT NULL OR iu.order_id IS NOT NULL)
SELECT *, CASE WHEN invoices = 0 THEN 'not invoiced' WHEN invoiced_units < ordered_units THEN 'short'
  WHEN invoiced_units = ordered_units THEN 'matched' ELSE 'over' END AS status FROM r
