-- Tickets at which a customer passes three tickets within 30 days.
WITH counted AS (
  SELECT t.ticket_id, t.customer_id, t.created_at, count(*) AS tickets_30d
  FROM (SELECT DISTINCT ticket_id, customer_id, created_at FROM support_tickets) t
  JOIN (SELECT DISTINCT ticket_id, customer_id, created_at FROM support_tickets) e
    ON e.customer_id = t.customer_id
    AND e.created_at >= t.created_at - INTERVAL 720 HOUR
    AND (e.created_at, e.ticket_id) <= (t.created_at, t.ticket_id)
  GROUP BY ALL
), compared AS (
  SELECT *, lag(tickets_30d, 1, 0) OVER (PARTITION BY customer_id ORDER BY created_at, ticket_id) AS before
  FROM counted
)
SELECT ticket_id, customer_id, created_at AS alert_at, tickets_30d
FROM compared
WHERE tickets_30d >= 4 AND before < 4
