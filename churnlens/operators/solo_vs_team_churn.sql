-- Churn of accounts with at most one team member against accounts with more.
WITH sz AS (SELECT customer_id, count(DISTINCT member_id) AS k FROM team_members GROUP BY customer_id),
a AS (
  SELECT CASE WHEN coalesce(sz.k, 0) <= 1 THEN 'solo' ELSE 'team' END AS team_type, a.churned
  FROM accounts a LEFT JOIN sz ON a.customer_id = sz.customer_id
),
t AS (SELECT * FROM (VALUES ('solo'), ('team')) v(team_type)),
g AS (
  SELECT t.team_type, count(a.team_type) AS n, count(*) FILTER (WHERE a.churned) AS c
  FROM t LEFT JOIN a ON a.team_type = t.team_type GROUP BY t.team_type
)
SELECT team_type, CAST(n AS BIGINT) AS customers, CAST(c AS BIGINT) AS churned_customers, (CASE WHEN (n) = 0 OR (n) IS NULL OR (c) IS NULL THEN NULL ELSE CAST(sign(c) * sign(n) * ((2 * abs(CAST(c AS HUGEINT)) * 10000 + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) AS DOUBLE) / 100 END) AS churn_rate_pct FROM g
