-- Monthly churn per tier over the base active at month start plus new subscriptions, all months filled.
WITH s AS (
  SELECT p.plan_tier, s.status, s.start_date, CASE WHEN s.end_date <= DATE '2025-07-01' THEN s.end_date END AS end_date
  FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
),
cal AS (
  SELECT t.plan_tier, CAST(g.m AS DATE) AS m
  FROM (SELECT DISTINCT plan_tier FROM s) t,
       (SELECT unnest(generate_series(CAST(date_trunc('month', min(start_date)) AS TIMESTAMP), TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS m FROM s) g
),
counts AS (
  SELECT c.m, c.plan_tier,
    CAST((SELECT count(*) FROM s WHERE s.plan_tier = c.plan_tier AND s.start_date < c.m AND (s.end_date IS NULL OR s.end_date >= c.m)) AS BIGINT) AS active_at_start,
    CAST((SELECT count(*) FROM s WHERE s.plan_tier = c.plan_tier AND date_trunc('month', s.start_date) = c.m) AS BIGINT) AS new_subscriptions,
    CAST((SELECT count(*) FROM s WHERE s.plan_tier = c.plan_tier AND s.status = 'cancelled' AND date_trunc('month', s.end_date) = c.m) AS BIGINT) AS cancellations
  FROM cal c
)
SELECT strftime(m, '%Y-%m') AS month, plan_tier, active_at_start, new_subscriptions, cancellations,
  (CASE WHEN ((active_at_start + new_subscriptions)) = 0 OR ((active_at_start + new_subscriptions)) IS NULL OR (cancellations) IS NULL THEN NULL ELSE CAST(sign(cancellations) * sign((active_at_start + new_subscriptions)) * ((2 * abs(CAST(cancellations AS HUGEINT)) * 10000 + abs(CAST((active_at_start + new_subscriptions) AS HUGEINT))) // (2 * abs(CAST((active_at_start + new_subscriptions) AS HUGEINT)))) AS DOUBLE) / 100 END) AS churn_rate_pct
FROM counts
