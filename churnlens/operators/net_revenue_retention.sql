-- Per signup-month cohort: MRR at the end of the signup month and twelve month ends later, net and gross retention.
WITH acc AS (
  SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort FROM accounts
),
s AS (
  SELECT s.customer_id, s.start_date, s.end_date, coalesce(s.mrr_usd, p.monthly_price_usd) AS mrr
  FROM subscriptions s LEFT JOIN plans p ON s.plan_id = p.plan_id
),
probe AS (
  SELECT a.customer_id, a.cohort, s.start_date, s.end_date, s.mrr,
    least(last_day(a.cohort), DATE '2025-07-01') AS cut0,
    least(last_day(CAST(a.cohort + INTERVAL 12 MONTH AS DATE)), DATE '2025-07-01') AS cut1
  FROM acc a JOIN s ON s.customer_id = a.customer_id
),
per_account AS (
  SELECT customer_id, cohort,
    coalesce(sum(mrr) FILTER (WHERE start_date <= cut0 AND (end_date IS NULL OR end_date > cut0)), 0) AS m0,
    coalesce(sum(mrr) FILTER (WHERE start_date <= cut1 AND (end_date IS NULL OR end_date > cut1)), 0) AS m1
  FROM probe GROUP BY customer_id, cohort
),
per_cohort AS (
  SELECT cohort, sum(m0) AS m0, sum(m1) AS m1, sum(least(m0, m1)) AS kept FROM per_account GROUP BY cohort
),
sizes AS (SELECT cohort, count(*) AS accounts FROM acc GROUP BY cohort),
r AS (
  SELECT z.cohort, z.accounts,
    CAST(coalesce(c.m0, 0) AS DECIMAL(22,2)) AS m0, CAST(coalesce(c.m1, 0) AS DECIMAL(22,2)) AS m1,
    CAST(coalesce(c.kept, 0) AS DECIMAL(22,2)) AS kept
  FROM sizes z LEFT JOIN per_cohort c ON c.cohort = z.cohort
  WHERE CAST(z.cohort + INTERVAL 12 MONTH AS DATE) <= DATE '2025-06-01'
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(accounts AS BIGINT) AS accounts,
  m0 AS start_mrr_usd, m1 AS mrr_after_usd,
  -- ratios x 100 to two places, halves up, from whole cents (all amounts are non-negative).
  CASE WHEN m0 = 0 THEN NULL ELSE CAST((2 * CAST(m1 * 100 AS HUGEINT) * 10000 + CAST(m0 * 100 AS HUGEINT))
    // (2 * CAST(m0 * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS net_retention_pct,
  CASE WHEN m0 = 0 THEN NULL ELSE CAST((2 * CAST(kept * 100 AS HUGEINT) * 10000 + CAST(m0 * 100 AS HUGEINT))
    // (2 * CAST(m0 * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS gross_retention_pct
FROM r
