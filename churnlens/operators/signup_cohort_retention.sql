-- Share of each signup-month cohort holding a running subscription at each later month end.
WITH acc AS (
  SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort FROM accounts
),
s AS (
  SELECT s.customer_id, s.start_date, s.end_date FROM subscriptions s JOIN acc ON s.customer_id = acc.customer_id
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM acc GROUP BY cohort),
months AS (
  SELECT CAST(g.m AS DATE) AS m, least(last_day(CAST(g.m AS DATE)), DATE '2025-07-01') AS cut
  FROM (SELECT unnest(generate_series(CAST(min(cohort) AS TIMESTAMP), TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS m FROM acc) g
),
cal AS (SELECT z.cohort, z.cohort_size, c.m, c.cut FROM sizes z JOIN months c ON c.m >= z.cohort),
act AS (
  SELECT c.cohort, c.m, count(DISTINCT a.customer_id) AS active
  FROM cal c JOIN acc a ON a.cohort = c.cohort JOIN s ON s.customer_id = a.customer_id
  WHERE s.start_date <= c.cut AND (s.end_date IS NULL OR s.end_date > c.cut)
  GROUP BY c.cohort, c.m
)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month,
  CAST(datediff('month', c.cohort, c.m) AS INTEGER) AS months_since_signup,
  CAST(c.cohort_size AS BIGINT) AS cohort_size,
  CAST(coalesce(a.active, 0) AS BIGINT) AS active_accounts,
  -- active / size x 100 to two places, halves up, from exact integers.
  CAST((2 * CAST(coalesce(a.active, 0) AS HUGEINT) * 10000 + c.cohort_size) // (2 * c.cohort_size) AS DOUBLE) / 100
    AS retention_pct
FROM cal c LEFT JOIN act a ON a.cohort = c.cohort AND a.m = c.m
