-- Current recurring revenue per customer from its active subscriptions.
SELECT customer_id, CAST(count(*) AS BIGINT) AS active_subscriptions,
  CAST(coalesce(sum(mrr_usd), 0) AS DECIMAL(22,2)) AS active_mrr_usd,
  CAST(coalesce(sum(mrr_usd), 0) * 12 AS DECIMAL(24,2)) AS arr_usd
FROM subscriptions WHERE status = 'active' GROUP BY customer_id
