-- Account pairs with an identical contact name.
SELECT a.customer_id AS id_1, a.company_name AS company_1, b.customer_id AS id_2, b.company_name AS company_2,
  'Matching Contact Name: ' || a.contact_name AS match_reason
FROM accounts a JOIN accounts b ON a.contact_name = b.contact_name AND a.customer_id < b.customer_id
