-- Monthly ticket volume with change against the preceding calendar month.
WITH m AS (
  SELECT date_trunc('month', timezone('UTC', created_at)) AS mo, count(*) AS tickets, count(DISTINCT customer_id) AS accounts
  FROM support_tickets GROUP BY 1
)
SELECT strftime(a.mo, '%Y-%m') AS month, CAST(a.tickets AS BIGINT) AS tickets, CAST(a.accounts AS BIGINT) AS accounts,
  (CASE WHEN (b.tickets) = 0 OR (b.tickets) IS NULL OR ((a.tickets - b.tickets)) IS NULL THEN NULL ELSE CAST(sign((a.tickets - b.tickets)) * sign(b.tickets) * ((2 * abs(CAST((a.tickets - b.tickets) AS HUGEINT)) * 10000 + abs(CAST(b.tickets AS HUGEINT))) // (2 * abs(CAST(b.tickets AS HUGEINT)))) AS DOUBLE) / 100 END) AS mom_change_pct
FROM m a LEFT JOIN m b ON b.mo = a.mo - INTERVAL 1 MONTH
