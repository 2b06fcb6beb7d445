WITH c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1)
SELECT c.customer_id, c.customer_name FROM c JOIN people p ON p.person_id = c.primary_contact_person_id
WHERE lower(rtrim(c.phone_number, ' ')) = lower(rtrim(p.phone_number, ' '))
