WITH n AS (SELECT h.city_id, h.valid_from, h.valid_to,
  (SELECT min(x.valid_from) FROM cities x WHERE x.city_id = h.city_id AND x.valid_from > h.valid_from) AS next_valid_from FROM cities h)
SELECT city_id, valid_from, valid_to, next_valid_from,
  CASE WHEN next_valid_from IS NULL AND valid_to = TIMESTAMP '9999-12-31 23:59:59.999999' THEN 'current'
       WHEN next_valid_from IS NULL THEN 'deleted' WHEN valid_to = next_valid_from THEN 'contiguous'
       WHEN valid_to < next_valid_from THEN 'gap' ELSE 'overlap' END AS status
FROM n
