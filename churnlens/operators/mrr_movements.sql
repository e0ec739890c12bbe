-- Monthly recurring-revenue bridge: new, reactivation, expansion, contraction and churned MRR per month.
WITH s AS (
  SELECT s.customer_id, s.start_date, s.end_date, coalesce(s.mrr_usd, p.monthly_price_usd) AS mrr
  FROM subscriptions s LEFT JOIN plans p ON s.plan_id = p.plan_id
),
cal AS (
  SELECT CAST(g.m AS DATE) AS m, least(last_day(CAST(g.m AS DATE)), DATE '2025-07-01') AS cut
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', min(start_date)) AS TIMESTAMP), TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS m FROM s) g
),
customers AS (SELECT DISTINCT customer_id FROM s),
-- Every customer's MRR at every month end (a dense grid; fine for a statement of the result).
grid AS (
  SELECT c.m, k.customer_id,
    CAST(coalesce(sum(s.mrr) FILTER (WHERE s.start_date <= c.cut AND (s.end_date IS NULL OR s.end_date > c.cut)), 0) AS DECIMAL(22,2)) AS cur
  FROM cal c CROSS JOIN customers k LEFT JOIN s ON s.customer_id = k.customer_id
  GROUP BY c.m, k.customer_id
),
steps AS (
  SELECT m, customer_id, cur,
    coalesce(lag(cur) OVER w, 0) AS prev,
    coalesce(max(CASE WHEN cur > 0 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1 AS was_paying
  FROM grid WINDOW w AS (PARTITION BY customer_id ORDER BY m)
),
monthly AS (
  SELECT m,
    coalesce(sum(cur) FILTER (WHERE prev <= 0 AND cur > 0 AND NOT was_paying), 0) AS new_mrr,
    coalesce(sum(cur) FILTER (WHERE prev <= 0 AND cur > 0 AND was_paying), 0) AS reactivation_mrr,
    coalesce(sum(cur - prev) FILTER (WHERE prev > 0 AND cur > prev), 0) AS expansion_mrr,
    coalesce(sum(prev - cur) FILTER (WHERE prev > 0 AND cur > 0 AND cur < prev), 0) AS contraction_mrr,
    coalesce(sum(prev) FILTER (WHERE prev > 0 AND cur <= 0), 0) AS churned_mrr,
    sum(cur) AS month_end_mrr,
    count(*) FILTER (WHERE cur > 0) AS paying
  FROM steps GROUP BY m
)
SELECT strftime(m, '%Y-%m') AS month,
  CAST(new_mrr AS DECIMAL(22,2)) AS new_mrr_usd,
  CAST(reactivation_mrr AS DECIMAL(22,2)) AS reactivation_mrr_usd,
  CAST(expansion_mrr AS DECIMAL(22,2)) AS expansion_mrr_usd,
  CAST(contraction_mrr AS DECIMAL(22,2)) AS contraction_mrr_usd,
  CAST(churned_mrr AS DECIMAL(22,2)) AS churned_mrr_usd,
  CAST(new_mrr + reactivation_mrr + expansion_mrr - contraction_mrr - churned_mrr AS DECIMAL(22,2)) AS net_mrr_change_usd,
  CAST(month_end_mrr AS DECIMAL(22,2)) AS month_end_mrr_usd,
  CAST(paying AS BIGINT) AS paying_customers
FROM monthly
