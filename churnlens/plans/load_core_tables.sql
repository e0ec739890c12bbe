-- Rows read, loaded (first row of each non-null key) and rejected per relational table.
WITH counts(table_name, rows_read, rows_loaded) AS (
  SELECT 'accounts', count(*), count(DISTINCT customer_id) FROM accounts
  UNION ALL SELECT 'plans', count(*), count(DISTINCT plan_id) FROM plans
  UNION ALL SELECT 'subscriptions', count(*), count(DISTINCT subscription_id) FROM subscriptions
  UNION ALL SELECT 'billing_invoices', count(*), count(DISTINCT invoice_id) FROM billing_invoices
  UNION ALL SELECT 'support_tickets', count(*), count(DISTINCT ticket_id) FROM support_tickets
  UNION ALL SELECT 'team_members', count(*), count(DISTINCT member_id) FROM team_members
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_loaded AS BIGINT) AS rows_loaded,
  CAST(rows_read - rows_loaded AS BIGINT) AS rows_rejected
FROM counts
