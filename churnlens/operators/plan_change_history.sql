-- Every subscription with a predecessor in its customer's history, with the MRR direction.
WITH h AS (
  SELECT subscription_id, customer_id, plan_id, start_date, mrr_usd,
    lag(subscription_id) OVER w AS previous_subscription_id, lag(plan_id) OVER w AS previous_plan_id,
    lag(mrr_usd) OVER w AS previous_mrr_usd
  FROM subscriptions WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, subscription_id)
)
SELECT subscription_id, customer_id, previous_subscription_id, previous_plan_id, plan_id, start_date AS change_date,
  previous_mrr_usd, mrr_usd,
  CASE WHEN mrr_usd IS NULL OR previous_mrr_usd IS NULL THEN 'unknown'
       WHEN mrr_usd > previous_mrr_usd THEN 'upgrade' WHEN mrr_usd < previous_mrr_usd THEN 'downgrade' ELSE 'same' END AS change_type
FROM h WHERE previous_subscription_id IS NOT NULL
