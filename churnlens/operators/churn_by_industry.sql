-- Churn rate per industry as stored and its gap to the group with the lowest rate.
WITH g AS (
  SELECT industry, count(*) AS n, count(*) FILTER (WHERE churned) AS c FROM accounts GROUP BY industry
),
b AS (SELECT arg_min(c, c / n) AS bc, arg_min(n, c / n) AS bn FROM g)
SELECT industry, CAST(n AS BIGINT) AS customers, CAST(c AS BIGINT) AS churned_customers,
  (CASE WHEN (n) = 0 OR (n) IS NULL OR (c) IS NULL THEN NULL ELSE CAST(sign(c) * sign(n) * ((2 * abs(CAST(c AS HUGEINT)) * 10000 + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) AS DOUBLE) / 100 END) AS churn_rate_pct,
  (CASE WHEN ((CAST(n AS HUGEINT) * bn)) = 0 OR ((CAST(n AS HUGEINT) * bn)) IS NULL OR ((CAST(c AS HUGEINT) * bn - CAST(bc AS HUGEINT) * n)) IS NULL THEN NULL ELSE CAST(sign((CAST(c AS HUGEINT) * bn - CAST(bc AS HUGEINT) * n)) * sign((CAST(n AS HUGEINT) * bn)) * ((2 * abs(CAST((CAST(c AS HUGEINT) * bn - CAST(bc AS HUGEINT) * n) AS HUGEINT)) * 10000 + abs(CAST((CAST(n AS HUGEINT) * bn) AS HUGEINT))) // (2 * abs(CAST((CAST(n AS HUGEINT) * bn) AS HUGEINT)))) AS DOUBLE) / 100 END) AS gap_to_best_pts
FROM g, b
