WITH c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1),
pairs AS (SELECT customer_id, primary_contact_person_id AS person_id FROM c WHERE primary_contact_person_id IS NOT NULL
  UNION SELECT customer_id, alternate_contact_person_id FROM c WHERE alternate_contact_person_id IS NOT NULL)
SELECT pairs.customer_id, pairs.person_id, coalesce(pairs.person_id = c.primary_contact_person_id, false) AS is_primary,
  coalesce(pairs.person_id = c.alternate_contact_person_id, false) AS is_alternate, p.full_name
FROM pairs JOIN c ON c.customer_id = pairs.customer_id LEFT JOIN people p ON p.person_id = pairs.person_id
