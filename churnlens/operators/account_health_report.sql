-- Per account value measures, segment, recent tickets and outreach flag.
WITH
raw AS (
  SELECT log_seq, received_at,
    CASE WHEN json_valid(doc) AND json_type(doc::JSON) = 'OBJECT' THEN doc::JSON END AS j
  FROM activity_logs
),
fields AS (
  SELECT log_seq, received_at, j,
    coalesce(json_extract_string(j, '$.member_id'), json_extract_string(j, '$.userId'), json_extract_string(j, '$.userID')) AS member_raw,
    coalesce(json_extract_string(j, '$.customer_id'), json_extract_string(j, '$.customerId')) AS customer_raw,
    json_extract_string(j, '$.timestamp') AS t,
    json_extract_string(j, '$.event_type') AS event_type,
    json_extract_string(j, '$.feature') AS feature,
    (json_exists(j, '$.feature') AND json_type(j, '$.feature') = 'NULL') AS feature_is_explicit_null,
    json_extract_string(j, '$.session_duration_sec') AS duration_raw,
    json_extract_string(j, '$.subscription_tier') AS subscription_tier
  FROM raw
),
timed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN 'iso_z'
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}') THEN 'iso_offset'
      WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN 'us_slash'
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 'space'
      WHEN starts_with(t, '{"$date":') AND json_valid(t)
           AND regexp_full_match(json_extract_string(t, '$."$date"'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
           AND len(json_keys(t::JSON)) = 1 THEN 'date_object'
    END AS kind
  FROM fields
),
parsed AS (
  SELECT *,
    CASE kind
      WHEN 'iso_z' THEN TRY_CAST(t AS TIMESTAMPTZ)
      WHEN 'iso_offset' THEN TRY_CAST(t AS TIMESTAMPTZ)
      WHEN 'us_slash' THEN timezone('UTC', try_strptime(t, '%m/%d/%Y %H:%M:%S'))
      WHEN 'space' THEN timezone('UTC', TRY_CAST(t AS TIMESTAMP))
      WHEN 'date_object' THEN TRY_CAST(json_extract_string(t, '$."$date"') AS TIMESTAMPTZ)
    END AS ts
  FROM timed
),
typed_all AS (
  SELECT log_seq, received_at, j IS NOT NULL AS parse_ok, kind, ts,
    CASE WHEN regexp_full_match(trim(member_raw), '[0-9]+') THEN TRY_CAST(trim(member_raw) AS BIGINT) END AS member_id,
    TRY_CAST(trunc(TRY_CAST(trim(customer_raw) AS DECIMAL(38,9))) AS BIGINT) AS customer_id,
    event_type, feature, coalesce(feature_is_explicit_null, false) AS feature_is_explicit_null,
    CASE WHEN regexp_full_match(trim(duration_raw), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(duration_raw) AS DOUBLE) END AS session_duration_sec,
    subscription_tier
  FROM parsed
),
typed AS (
  SELECT log_seq, received_at, member_id, customer_id, ts, event_type, feature, feature_is_explicit_null,
         session_duration_sec, subscription_tier
  FROM typed_all WHERE parse_ok AND ts IS NOT NULL
),
deduped AS (
  SELECT * FROM (
    SELECT log_seq, member_id, customer_id, ts, event_type, coalesce(feature, 'general') AS feature,
           session_duration_sec, subscription_tier,
           row_number() OVER (PARTITION BY customer_id, ts, event_type ORDER BY log_seq) AS rn
    FROM typed WHERE customer_id IS NOT NULL) WHERE rn = 1
),
merged AS (
  SELECT d.log_seq, d.customer_id, d.member_id, d.ts, d.event_type, d.feature, d.session_duration_sec,
         d.subscription_tier, a.company_name, a.signup_date, a.plan_tier, a.churned
  FROM deduped d JOIN accounts a ON d.customer_id = a.customer_id
),
act AS (SELECT customer_id, count(*) AS e, count(DISTINCT feature) AS f FROM merged GROUP BY customer_id),
seg AS (
  SELECT a.customer_id, a.plan_tier, CAST(coalesce(act.e, 0) AS BIGINT) AS total_events,
    CAST(coalesce(act.f, 0) AS BIGINT) AS unique_features,
    CASE WHEN a.churned THEN 'Churned'
         WHEN coalesce(act.e, 0) > 5 AND coalesce(act.f, 0) >= 3 THEN 'Power Users'
         WHEN coalesce(act.e, 0) >= 2 THEN 'Core Users'
         WHEN coalesce(act.e, 0) = 1 THEN 'Casual Users'
         ELSE 'Dormant / At Risk' END AS segment
  FROM accounts a LEFT JOIN act ON a.customer_id = act.customer_id
),
ltv AS (
  SELECT s.customer_id, sum(i.total_usd) AS ltv FROM billing_invoices i JOIN subscriptions s ON i.subscription_id = s.subscription_id
  WHERE i.status = 'paid' GROUP BY s.customer_id
),
act2 AS (SELECT customer_id, count(*) AS e, count(DISTINCT CASE WHEN feature <> 'general' THEN feature END) AS f FROM merged GROUP BY customer_id),
snap AS (SELECT customer_id, coalesce(sum(mrr_usd), 0) AS mrr FROM subscriptions WHERE status = 'active' GROUP BY customer_id),
feat AS (
  SELECT a.customer_id, a.company_name, a.industry, a.signup_source, a.plan_tier, a.churned,
    CASE WHEN a.nps_score BETWEEN 0 AND 10 THEN a.nps_score END AS nps_score,
    CAST(coalesce(ltv.ltv, 0) AS DECIMAL(22,2)) AS ltv_usd,
    CAST(DATE '2025-07-01' - a.signup_date AS INTEGER) AS tenure_days,
    CAST(coalesce(act2.e, 0) AS BIGINT) AS total_events, CAST(coalesce(act2.f, 0) AS BIGINT) AS distinct_features,
    CAST(coalesce(snap.mrr, 0) AS DECIMAL(22,2)) AS active_mrr_usd
  FROM accounts a LEFT JOIN ltv ON ltv.customer_id = a.customer_id LEFT JOIN act2 ON act2.customer_id = a.customer_id
  LEFT JOIN snap ON snap.customer_id = a.customer_id
)
, rt AS (
  SELECT customer_id, count(*) AS n FROM support_tickets
  WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY customer_id)
SELECT f.customer_id, s.segment, f.ltv_usd, f.tenure_days, f.total_events, f.active_mrr_usd,
  CAST(f.active_mrr_usd * 12 AS DECIMAL(24,2)) AS arr_usd, f.nps_score, CAST(coalesce(rt.n, 0) AS BIGINT) AS recent_tickets,
  (NOT f.churned AND coalesce(rt.n, 0) >= 4) AS needs_outreach
FROM feat f JOIN seg s ON s.customer_id = f.customer_id LEFT JOIN rt ON rt.customer_id = f.customer_id
