-- Invoice value billed, paid, failed, refunded and pending per month of issue and plan tier.
WITH plan_of AS (SELECT subscription_id, min(plan_id) AS plan_id FROM subscriptions GROUP BY subscription_id),
i AS (
  SELECT strftime(b.issued_at, '%Y-%m') AS month, coalesce(p.plan_tier, 'unknown') AS plan_tier, b.status, b.total_usd
  FROM billing_invoices b
  LEFT JOIN plan_of s ON s.subscription_id = b.subscription_id
  LEFT JOIN plans p ON p.plan_id = s.plan_id
),
a AS (
  SELECT month, plan_tier, count(*) AS invoices,
    coalesce(sum(total_usd) FILTER (WHERE status <> 'void' OR status IS NULL), 0) AS billed,
    coalesce(sum(total_usd) FILTER (WHERE status = 'paid'), 0) AS paid,
    coalesce(sum(total_usd) FILTER (WHERE status = 'failed'), 0) AS failed,
    coalesce(sum(total_usd) FILTER (WHERE status = 'refunded'), 0) AS refunded,
    coalesce(sum(total_usd) FILTER (WHERE status = 'pending'), 0) AS pending,
    count(*) FILTER (WHERE status = 'failed') AS failed_invoices
  FROM i GROUP BY month, plan_tier
)
SELECT month, plan_tier, CAST(invoices AS BIGINT) AS invoices,
  CAST(billed AS DECIMAL(22,2)) AS billed_usd, CAST(paid AS DECIMAL(22,2)) AS paid_usd,
  CAST(failed AS DECIMAL(22,2)) AS failed_usd, CAST(refunded AS DECIMAL(22,2)) AS refunded_usd,
  CAST(pending AS DECIMAL(22,2)) AS pending_usd, CAST(failed_invoices AS BIGINT) AS failed_invoices,
  -- paid / billed x 100 to two places, halves away from zero, in whole cents.
  CASE WHEN billed = 0 THEN NULL ELSE
    CAST(sign(paid) * sign(billed) * ((2 * abs(CAST(paid * 100 AS HUGEINT)) * 10000 + abs(CAST(billed * 100 AS HUGEINT)))
      // (2 * abs(CAST(billed * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS collection_rate_pct
FROM a
