-- Time between the first occurrences of adjacent onboarding steps: users, median and mean seconds.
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
gaps AS (
  SELECT a.pos, (epoch_us(fb.first_ts) - epoch_us(fa.first_ts)) / 1e6 AS gap
  FROM step_order a
  JOIN step_order b ON b.pos = a.pos + 1
  JOIN firsts fa ON fa.step = a.step
  JOIN firsts fb ON fb.step = b.step AND fb.member_id = fa.member_id
  WHERE fb.first_ts >= fa.first_ts
)
SELECT a.step AS from_step, b.step AS to_step,
  CAST(count(g.gap) AS BIGINT) AS users,
  CAST(median(g.gap) AS DOUBLE) AS median_seconds,
  CAST(avg(g.gap) AS DOUBLE) AS mean_seconds
FROM step_order a
JOIN step_order b ON b.pos = a.pos + 1
LEFT JOIN gaps g ON g.pos = a.pos
GROUP BY a.pos, a.step, b.step
