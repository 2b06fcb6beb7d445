SELECT * FROM cities WHERE valid_from <= TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2015-01-01 00:00:00' < valid_to
