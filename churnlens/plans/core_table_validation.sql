-- Rows checked and rows failing each reference and value check of the relational tables.
WITH
acc_keys AS (SELECT DISTINCT customer_id FROM accounts WHERE customer_id IS NOT NULL),
plan_keys AS (SELECT DISTINCT plan_id FROM plans WHERE plan_id IS NOT NULL),
sub_keys AS (SELECT DISTINCT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL),
dup AS (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1),
checks(pos, table_name, check_name, rows_checked, rows_failed) AS (
  SELECT 1, 'accounts', 'duplicate_key', (SELECT count(*) FROM accounts),
    (SELECT count(*) FROM accounts WHERE customer_id IN (SELECT customer_id FROM dup))
  UNION ALL
  SELECT 2, 'accounts', 'nps_out_of_range', (SELECT count(*) FROM accounts),
    (SELECT count(*) FROM accounts WHERE nps_score IS NOT NULL AND (nps_score < 0 OR nps_score > 10))
  UNION ALL
  SELECT 3, 'subscriptions', 'unknown_customer', (SELECT count(*) FROM subscriptions),
    (SELECT count(*) FROM subscriptions WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM acc_keys))
  UNION ALL
  SELECT 4, 'subscriptions', 'unknown_plan', (SELECT count(*) FROM subscriptions),
    (SELECT count(*) FROM subscriptions WHERE plan_id IS NULL OR plan_id NOT IN (SELECT plan_id FROM plan_keys))
  UNION ALL
  SELECT 5, 'subscriptions', 'null_mrr', (SELECT count(*) FROM subscriptions),
    (SELECT count(*) FROM subscriptions WHERE mrr_usd IS NULL)
  UNION ALL
  SELECT 6, 'billing_invoices', 'unknown_subscription', (SELECT count(*) FROM billing_invoices),
    (SELECT count(*) FROM billing_invoices
     WHERE subscription_id IS NULL OR subscription_id NOT IN (SELECT subscription_id FROM sub_keys))
  UNION ALL
  SELECT 7, 'billing_invoices', 'null_total', (SELECT count(*) FROM billing_invoices),
    (SELECT count(*) FROM billing_invoices WHERE total_usd IS NULL)
  UNION ALL
  SELECT 8, 'support_tickets', 'unknown_customer', (SELECT count(*) FROM support_tickets),
    (SELECT count(*) FROM support_tickets WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM acc_keys))
  UNION ALL
  SELECT 9, 'team_members', 'unknown_customer', (SELECT count(*) FROM team_members),
    (SELECT count(*) FROM team_members WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM acc_keys))
)
SELECT table_name, check_name, CAST(rows_checked AS BIGINT) AS rows_checked, CAST(rows_failed AS BIGINT) AS rows_failed
FROM checks
