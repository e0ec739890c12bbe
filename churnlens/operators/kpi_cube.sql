-- KPI cards for every industry and signup-source filter with subtotals and the total.
WITH snap AS (SELECT customer_id, sum(mrr_usd) AS mrr FROM subscriptions WHERE status = 'active' GROUP BY customer_id),
a AS (
  SELECT a.industry, a.signup_source, a.churned, snap.mrr, CASE WHEN a.nps_score BETWEEN 0 AND 10 THEN a.nps_score END AS nps
  FROM accounts a LEFT JOIN snap ON a.customer_id = snap.customer_id
),
g AS (
  SELECT industry, signup_source, grouping(industry, signup_source) AS lvl, count(*) AS n,
    count(*) FILTER (WHERE churned) AS c, sum(mrr) AS mrr, sum(nps) AS ns, count(nps) AS nk
  FROM a GROUP BY CUBE (industry, signup_source)
)
SELECT industry, signup_source, CAST(lvl AS INTEGER) AS grouping_level, CAST(n AS BIGINT) AS customers,
  CAST(c AS BIGINT) AS churned_customers, (CASE WHEN (n) = 0 OR (n) IS NULL OR (c) IS NULL THEN NULL ELSE CAST(sign(c) * sign(n) * ((2 * abs(CAST(c AS HUGEINT)) * 10000 + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) AS DOUBLE) / 100 END) AS churn_rate_pct,
  CAST(coalesce(mrr, 0) AS DECIMAL(18,2)) AS active_mrr_usd, (CASE WHEN (nk) = 0 OR (nk) IS NULL OR (ns) IS NULL THEN NULL ELSE CAST(sign(ns) * sign(nk) * ((2 * abs(CAST(ns AS HUGEINT)) * 100 + abs(CAST(nk AS HUGEINT))) // (2 * abs(CAST(nk AS HUGEINT)))) AS DOUBLE) / 100 END) AS avg_nps
FROM g
