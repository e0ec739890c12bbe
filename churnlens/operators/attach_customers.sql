-- Deduplicated events of known customers with their account columns.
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
    SELECT log_seq, member_id, customer_id, ts, event_type, feature AS feature,
           session_duration_sec, subscription_tier,
           row_number() OVER (PARTITION BY customer_id, ts, event_type ORDER BY log_seq) AS rn
    FROM typed WHERE customer_id IS NOT NULL) WHERE rn = 1
),
merged AS (
  SELECT d.log_seq, d.customer_id, d.member_id, d.ts, d.event_type, d.feature, d.session_duration_sec,
         d.subscription_tier, a.company_name, a.signup_date, a.plan_tier, a.churned
  FROM deduped d JOIN accounts a ON d.customer_id = a.customer_id
)
SELECT log_seq, customer_id, company_name, signup_date, plan_tier, churned FROM merged
