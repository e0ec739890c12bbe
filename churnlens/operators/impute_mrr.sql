-- Subscription MRR with missing values filled from the plan price.
SELECT s.subscription_id, CAST(coalesce(s.mrr_usd, p.monthly_price_usd) AS DECIMAL(12,2)) AS mrr_usd,
  (s.mrr_usd IS NULL AND p.monthly_price_usd IS NOT NULL) AS mrr_imputed
FROM subscriptions s LEFT JOIN plans p ON s.plan_id = p.plan_id
