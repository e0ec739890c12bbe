-- Total ARR of the high-ticket accounts.

WITH recent AS (
  SELECT customer_id, count(*) AS recent_tickets FROM support_tickets
  WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  GROUP BY customer_id HAVING count(*) >= 4
),
snap AS (
  SELECT customer_id, coalesce(sum(mrr_usd), 0) AS mrr FROM subscriptions WHERE status = 'active' GROUP BY customer_id
),
high AS (
  SELECT r.customer_id, CAST(r.recent_tickets AS BIGINT) AS recent_tickets,
    CAST(coalesce(s.mrr, 0) AS DECIMAL(22,2)) AS active_mrr_usd,
    CAST(coalesce(s.mrr, 0) * 12 AS DECIMAL(24,2)) AS arr_usd
  FROM recent r LEFT JOIN snap s ON r.customer_id = s.customer_id
)
SELECT CAST(count(*) AS BIGINT) AS accounts, CAST(count(*) FILTER (WHERE arr_usd > 0) AS BIGINT) AS accounts_with_revenue,
  CAST(coalesce(sum(arr_usd), 0) AS DECIMAL(28,2)) AS total_arr_usd FROM high
