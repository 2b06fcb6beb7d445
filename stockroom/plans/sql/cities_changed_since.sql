SELECT city_id, city_name, valid_from FROM cities WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999999'
EXCEPT
SELECT city_id, city_name, valid_from FROM cities WHERE valid_from <= TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2015-01-01 00:00:00' < valid_to
