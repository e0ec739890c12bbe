-- NPS scores outside 0..10 set to null.
SELECT customer_id, CASE WHEN nps_score BETWEEN 0 AND 10 THEN nps_score END AS nps_score FROM accounts
