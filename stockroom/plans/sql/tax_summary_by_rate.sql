WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
x AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, l.tax_rate,
    CAST(l.quantity AS HUGEINT) * CAST(l.unit_price * 100 AS HUGEINT) AS net_cents,
    CAST(l.quantity AS HUGEINT) * CAST(l.unit_price * 100 AS HUGEINT) * CAST(l.tax_rate * 1000 AS HUGEINT) AS tax_e7,
    CAST(l.quantity AS HUGEINT) * CAST(l.unit_price * 100 AS HUGEINT) * (100000 + CAST(l.tax_rate * 1000 AS HUGEINT)) AS gross_e7
  FROM l JOIN o ON o.order_id = l.order_id WHERE o.order_date IS NOT NULL AND l.unit_price IS NOT NULL)
SELECT year, tax_rate, count(*) AS lines,
  CAST(CAST(sum(net_cents) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS total_excluding_tax,
  CAST(CAST(sum((sign(tax_e7) * ((abs(tax_e7) + 50000) // 100000))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS tax_amount,
  CAST(CAST(sum((sign(gross_e7) * ((abs(gross_e7) + 50000) // 100000))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS total_including_tax
FROM x GROUP BY year, tax_rate
