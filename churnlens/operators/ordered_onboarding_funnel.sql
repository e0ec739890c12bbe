-- Users completing onboarding steps in order: each stage requires every earlier step first.
WITH
oraw AS (
  SELECT log_seq, received_at,
    CASE WHEN json_valid(doc) AND json_type(doc::JSON) = 'OBJECT' THEN doc::JSON END AS j
  FROM onboarding_logs
),
ofields AS (
  SELECT log_seq, received_at, j,
    coalesce(json_extract_string(j, '$.member_id'), json_extract_string(j, '$.userId')) AS member_raw,
    json_extract_string(j, '$.customer_id') AS customer_raw,
    json_extract_string(j, '$.timestamp') AS t,
    json_extract_string(j, '$.event_type') AS event_type
  FROM oraw
),
oparsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(t AS TIMESTAMPTZ)
      WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN timezone('UTC', try_strptime(t, '%m/%d/%Y %H:%M:%S'))
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN timezone('UTC', TRY_CAST(t AS TIMESTAMP))
      WHEN starts_with(t, '{"$date":') AND json_valid(t) AND len(json_keys(t::JSON)) = 1
           AND regexp_full_match(json_extract_string(t, '$."$date"'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
        THEN TRY_CAST(json_extract_string(t, '$."$date"') AS TIMESTAMPTZ)
    END AS ts
  FROM ofields
),
steps AS (
  SELECT log_seq, received_at,
    CASE WHEN regexp_full_match(trim(member_raw), '[0-9]+') THEN TRY_CAST(trim(member_raw) AS BIGINT) END AS member_id,
    TRY_CAST(trunc(TRY_CAST(trim(customer_raw) AS DECIMAL(38,9))) AS BIGINT) AS customer_id,
    ts, event_type
  FROM oparsed WHERE j IS NOT NULL AND ts IS NOT NULL
),
firsts AS (
  SELECT member_id, event_type AS step, min(ts) AS first_ts
  FROM steps
  WHERE member_id IS NOT NULL AND event_type IN ('signup', 'first_login', 'workspace_created', 'first_project', 'invited_teammate')
  GROUP BY member_id, event_type
),
step_order(pos, step) AS (
  VALUES (1, 'signup'), (2, 'first_login'), (3, 'workspace_created'), (4, 'first_project'), (5, 'invited_teammate')
),
per_member AS (
  SELECT member_id,
    min(first_ts) FILTER (WHERE step = 'signup') AS f1,
    min(first_ts) FILTER (WHERE step = 'first_login') AS f2,
    min(first_ts) FILTER (WHERE step = 'workspace_created') AS f3,
    min(first_ts) FILTER (WHERE step = 'first_project') AS f4,
    min(first_ts) FILTER (WHERE step = 'invited_teammate') AS f5
  FROM firsts GROUP BY member_id
),
-- A member reaches stage 1 with any signup, and stage i+1 when it reached stage i
-- and its first step i+1 is not before its first step i.
reached AS (
  SELECT member_id,
    f1 IS NOT NULL AS r1,
    f1 IS NOT NULL AND f2 >= f1 AS r2,
    f1 IS NOT NULL AND f2 >= f1 AND f3 >= f2 AS r3,
    f1 IS NOT NULL AND f2 >= f1 AND f3 >= f2 AND f4 >= f3 AS r4,
    f1 IS NOT NULL AND f2 >= f1 AND f3 >= f2 AND f4 >= f3 AND f5 >= f4 AS r5
  FROM per_member
),
reach AS (
  SELECT member_id, 1 AS pos FROM reached WHERE r1
  UNION ALL SELECT member_id, 2 FROM reached WHERE r2
  UNION ALL SELECT member_id, 3 FROM reached WHERE r3
  UNION ALL SELECT member_id, 4 FROM reached WHERE r4
  UNION ALL SELECT member_id, 5 FROM reached WHERE r5
),
counts AS (
  SELECT o.pos, o.step, CAST(count(r.member_id) AS BIGINT) AS users
  FROM step_order o LEFT JOIN reach r ON r.pos = o.pos
  GROUP BY o.pos, o.step
),
with_prev AS (
  SELECT pos, step, users, lag(users) OVER (ORDER BY pos) AS prev FROM counts
),
tenths AS (
  SELECT *, CAST(users AS HUGEINT) * 1000 // prev AS q, CAST(users AS HUGEINT) * 1000 % prev AS r
  FROM with_prev WHERE prev > 0
)
SELECT w.pos::INTEGER AS stage, w.step, w.users,
  -- users / prev x 100 to one place, ties to the even tenth, from exact integers.
  CAST(t.q + CASE WHEN 2 * t.r > w.prev OR (2 * t.r = w.prev AND t.q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 10
    AS conversion_pct
FROM with_prev w LEFT JOIN tenths t ON t.pos = w.pos
