WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
sold AS (SELECT DISTINCT stock_item_id, date_trunc('month', order_date)::DATE AS m, customer_id FROM l JOIN o USING (order_id)
  WHERE order_date IS NOT NULL AND stock_item_id IN (SELECT stock_item_id FROM stock_items)),
spread AS (SELECT stock_item_id, customer_id, back, (m + to_months(back::INTEGER))::DATE AS month_start FROM sold, range(12) t(back))
SELECT stock_item_id, month_start,
  count(DISTINCT customer_id) FILTER (back < 1) AS customers_1_month,
  count(DISTINCT customer_id) FILTER (back < 3) AS customers_3_months,
  count(DISTINCT customer_id) AS customers_12_months
FROM spread WHERE month_start <= (SELECT max(m) FROM sold)
GROUP BY ALL
