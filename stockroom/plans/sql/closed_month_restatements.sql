WITH months AS (
  SELECT DISTINCT date_trunc('month', order_date)::DATE AS m, (date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS closes
  FROM sales_orders WHERE order_date IS NOT NULL),
moments AS (SELECT m, closes AS moment, true AS closed FROM months UNION ALL SELECT m, TIMESTAMP '9999-12-31', false FROM months),
o AS (SELECT m, closed, order_id, arg_max(coalesce(order_date, DATE '0001-01-01'), last_edited_when) AS day
      FROM moments JOIN sales_orders ON last_edited_when < moment GROUP BY ALL),
l AS (SELECT m, closed, order_line_id, arg_max({'id': order_id, 'amount': quantity * unit_price}, last_edited_when) AS line
      FROM moments JOIN order_lines ON last_edited_when < moment GROUP BY ALL),
s AS (SELECT l.m, l.closed, line.amount AS amount FROM l JOIN o ON o.m = l.m AND o.closed = l.closed AND o.order_id = line.id
      WHERE date_trunc('month', day) = l.m)
SELECT m AS month_start,
       count(*) FILTER (WHERE closed) AS closed_lines, coalesce(sum(amount) FILTER (WHERE closed), 0) AS closed_net,
       count(*) FILTER (WHERE NOT closed) AS current_lines, coalesce(sum(amount) FILTER (WHERE NOT closed), 0) AS current_net,
       current_net - closed_net AS net_change
FROM s GROUP BY m
