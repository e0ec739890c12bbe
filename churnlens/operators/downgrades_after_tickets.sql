-- Downgrades since 2025-04-02 preceded by four or more tickets in the 30 days before.
WITH h AS (
  SELECT subscription_id, customer_id, plan_id, start_date, mrr_usd,
    lag(plan_id) OVER w AS previous_plan_id, lag(mrr_usd) OVER w AS previous_mrr,
    lag(subscription_id) OVER w AS prev_id
  FROM subscriptions WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, subscription_id)
),
d AS (
  SELECT * FROM h WHERE prev_id IS NOT NULL AND start_date >= DATE '2025-04-02'
    AND mrr_usd IS NOT NULL AND previous_mrr IS NOT NULL AND mrr_usd < previous_mrr
),
k AS (
  SELECT d.subscription_id, count(*) AS n FROM d JOIN support_tickets t ON t.customer_id = d.customer_id
   AND t.created_at >= timezone('UTC', CAST(d.start_date AS TIMESTAMP)) - INTERVAL 30 DAY
   AND t.created_at < timezone('UTC', CAST(d.start_date AS TIMESTAMP))
  GROUP BY d.subscription_id HAVING count(*) >= 4
)
SELECT d.customer_id, a.company_name, pp.plan_name AS previous_plan, cp.plan_name AS current_plan, d.start_date AS downgrade_date
FROM d JOIN k ON d.subscription_id = k.subscription_id
JOIN accounts a ON a.customer_id = d.customer_id
JOIN plans pp ON pp.plan_id = d.previous_plan_id JOIN plans cp ON cp.plan_id = d.plan_id
