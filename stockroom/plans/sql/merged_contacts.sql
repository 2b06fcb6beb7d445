WITH p AS (SELECT *, min(person_id) OVER (PARTITION BY lower(rtrim(full_name, ' ')), lower(rtrim(email_address, ' ')),
    CASE WHEN email_address IS NULL THEN person_id END) AS contact_id FROM people),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1)
SELECT contact_id,
  (SELECT full_name FROM people WHERE person_id = contact_id) AS full_name,
  count(*) AS people,
  (SELECT q.phone_number FROM p q WHERE q.contact_id = p.contact_id AND q.phone_number IS NOT NULL ORDER BY q.valid_from DESC, q.person_id LIMIT 1) AS phone_number,
  bool_or(is_employee) AS is_employee,
  (SELECT count(DISTINCT customer_id) FROM c JOIN p q ON q.person_id IN (primary_contact_person_id, alternate_contact_person_id) WHERE q.contact_id = p.contact_id) AS customers,
  (SELECT count(DISTINCT supplier_id) FROM suppliers JOIN p q ON q.person_id IN (primary_contact_person_id, alternate_contact_person_id) WHERE q.contact_id = p.contact_id) AS suppliers
FROM p GROUP BY contact_id
