-- Who can be reached for which company, then everybody's own numbers.
WITH companies AS (
  SELECT phone_number, fax_number, [primary_contact_person_id, alternate_contact_person_id] AS contact_ids FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1
  UNION ALL BY NAME
  SELECT phone_number, fax_number, [primary_contact_person_id, alternate_contact_person_id] AS contact_ids FROM suppliers),
reachable AS (
  SELECT unnest(list_distinct(contact_ids)) AS person_id, phone_number AS company_phone, fax_number AS company_fax FROM companies
  UNION ALL BY NAME
  SELECT person_id, phone_number AS company_phone, fax_number AS company_fax FROM people WHERE is_employee)
SELECT DISTINCT full_name, fax_number, phone_number, company_phone, company_fax FROM reachable JOIN people USING (person_id)
