-- Monthly new subscriptions and month-end MRR (plan price when missing), with its change.
WITH s AS (
  SELECT s.start_date, s.end_date, coalesce(s.mrr_usd, p.monthly_price_usd) AS mrr
  FROM subscriptions s LEFT JOIN plans p ON s.plan_id = p.plan_id
),
cal AS (
  SELECT CAST(g.m AS DATE) AS m, least(last_day(CAST(g.m AS DATE)), DATE '2025-07-01') AS cut
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', min(start_date)) AS TIMESTAMP), TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS m FROM s) g
),
v AS (
  SELECT c.m,
    CAST((SELECT count(*) FROM s WHERE date_trunc('month', s.start_date) = c.m) AS BIGINT) AS new_subscriptions,
    CAST(coalesce((SELECT sum(mrr) FROM s WHERE s.start_date <= c.cut AND (s.end_date IS NULL OR s.end_date > c.cut)), 0) AS DECIMAL(22,2)) AS month_end_mrr_usd
  FROM cal c
)
SELECT strftime(m, '%Y-%m') AS month, new_subscriptions, month_end_mrr_usd,
  CAST(month_end_mrr_usd - lag(month_end_mrr_usd) OVER (ORDER BY m) AS DECIMAL(22,2)) AS mrr_change_usd
FROM v
