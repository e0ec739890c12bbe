-- Per churned account: tickets in the 30 days before its last subscription ended, against its earlier rate.
WITH ends AS (
  SELECT customer_id, max(end_date) AS churn_date FROM subscriptions
  GROUP BY customer_id HAVING count(*) FILTER (WHERE end_date IS NULL) = 0 AND max(end_date) IS NOT NULL
),
c AS (
  SELECT a.customer_id, a.company_name, a.signup_date, e.churn_date,
    CAST(e.churn_date - INTERVAL 30 DAY AS DATE) AS window_start
  FROM accounts a JOIN ends e ON e.customer_id = a.customer_id
  WHERE a.churned
),
n AS (
  SELECT c.*,
    (SELECT count(*) FROM support_tickets t WHERE t.customer_id = c.customer_id
       AND t.created_at >= CAST(c.window_start AS TIMESTAMP) AND t.created_at < CAST(c.churn_date AS TIMESTAMP)) AS recent,
    (SELECT count(*) FROM support_tickets t WHERE t.customer_id = c.customer_id
       AND t.created_at >= CAST(c.signup_date AS TIMESTAMP) AND t.created_at < CAST(c.window_start AS TIMESTAMP)) AS earlier,
    datediff('day', c.signup_date, c.window_start) AS span
  FROM c
)
SELECT customer_id, company_name, churn_date, CAST(recent AS BIGINT) AS recent_tickets,
  CAST(earlier AS BIGINT) AS earlier_tickets,
  -- earlier tickets per 30 days, and recent tickets over that rate, to two places, halves up.
  CASE WHEN span > 0 THEN CAST((2 * CAST(earlier * 30 AS HUGEINT) * 100 + span) // (2 * span) AS DOUBLE) / 100 END
    AS earlier_monthly_rate,
  CASE WHEN span > 0 AND earlier > 0 THEN
    CAST((2 * CAST(recent * span AS HUGEINT) * 100 + earlier * 30) // (2 * earlier * 30) AS DOUBLE) / 100 END
    AS burst_ratio,
  recent > 3 AND (span <= 0 OR recent * span >= 2 * earlier * 30) AS burst
FROM n
