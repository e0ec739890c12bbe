-- Users at each onboarding step and drop-off between steps.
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
)
, c AS (SELECT count(DISTINCT coalesce(CAST(member_id AS VARCHAR), '<null>')) FILTER (WHERE event_type = 'signup') AS stage_1_signup, count(DISTINCT coalesce(CAST(member_id AS VARCHAR), '<null>')) FILTER (WHERE event_type = 'first_login') AS stage_2_login, count(DISTINCT coalesce(CAST(member_id AS VARCHAR), '<null>')) FILTER (WHERE event_type = 'workspace_created') AS stage_3_workspace, count(DISTINCT coalesce(CAST(member_id AS VARCHAR), '<null>')) FILTER (WHERE event_type = 'first_project') AS stage_4_project, count(DISTINCT coalesce(CAST(member_id AS VARCHAR), '<null>')) FILTER (WHERE event_type = 'invited_teammate') AS stage_5_invite, count(*) AS total FROM steps)
SELECT CAST(stage_1_signup AS BIGINT) AS stage_1_signup, CAST(stage_2_login AS BIGINT) AS stage_2_login, (CASE WHEN (greatest(stage_1_signup, 1)) = 0 OR (greatest(stage_1_signup, 1)) IS NULL THEN NULL ELSE CAST((CAST((stage_1_signup - stage_2_login) AS HUGEINT) * 1000 // CAST(greatest(stage_1_signup, 1) AS HUGEINT)) + CASE WHEN (2 * (CAST((stage_1_signup - stage_2_login) AS HUGEINT) * 1000 - (CAST((stage_1_signup - stage_2_login) AS HUGEINT) * 1000 // CAST(greatest(stage_1_signup, 1) AS HUGEINT)) * CAST(greatest(stage_1_signup, 1) AS HUGEINT))) > CAST(greatest(stage_1_signup, 1) AS HUGEINT) OR ((2 * (CAST((stage_1_signup - stage_2_login) AS HUGEINT) * 1000 - (CAST((stage_1_signup - stage_2_login) AS HUGEINT) * 1000 // CAST(greatest(stage_1_signup, 1) AS HUGEINT)) * CAST(greatest(stage_1_signup, 1) AS HUGEINT))) = CAST(greatest(stage_1_signup, 1) AS HUGEINT) AND (CAST((stage_1_signup - stage_2_login) AS HUGEINT) * 1000 // CAST(greatest(stage_1_signup, 1) AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 10 END) AS drop_1_to_2_pct, CAST(stage_3_workspace AS BIGINT) AS stage_3_workspace, (CASE WHEN (greatest(stage_2_login, 1)) = 0 OR (greatest(stage_2_login, 1)) IS NULL THEN NULL ELSE CAST((CAST((stage_2_login - stage_3_workspace) AS HUGEINT) * 1000 // CAST(greatest(stage_2_login, 1) AS HUGEINT)) + CASE WHEN (2 * (CAST((stage_2_login - stage_3_workspace) AS HUGEINT) * 1000 - (CAST((stage_2_login - stage_3_workspace) AS HUGEINT) * 1000 // CAST(greatest(stage_2_login, 1) AS HUGEINT)) * CAST(greatest(stage_2_login, 1) AS HUGEINT))) > CAST(greatest(stage_2_login, 1) AS HUGEINT) OR ((2 * (CAST((stage_2_login - stage_3_workspace) AS HUGEINT) * 1000 - (CAST((stage_2_login - stage_3_workspace) AS HUGEINT) * 1000 // CAST(greatest(stage_2_login, 1) AS HUGEINT)) * CAST(greatest(stage_2_login, 1) AS HUGEINT))) = CAST(greatest(stage_2_login, 1) AS HUGEINT) AND (CAST((stage_2_login - stage_3_workspace) AS HUGEINT) * 1000 // CAST(greatest(stage_2_login, 1) AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 10 END) AS drop_2_to_3_pct, CAST(stage_4_project AS BIGINT) AS stage_4_project, (CASE WHEN (greatest(stage_3_workspace, 1)) = 0 OR (greatest(stage_3_workspace, 1)) IS NULL THEN NULL ELSE CAST((CAST((stage_3_workspace - stage_4_project) AS HUGEINT) * 1000 // CAST(greatest(stage_3_workspace, 1) AS HUGEINT)) + CASE WHEN (2 * (CAST((stage_3_workspace - stage_4_project) AS HUGEINT) * 1000 - (CAST((stage_3_workspace - stage_4_project) AS HUGEINT) * 1000 // CAST(greatest(stage_3_workspace, 1) AS HUGEINT)) * CAST(greatest(stage_3_workspace, 1) AS HUGEINT))) > CAST(greatest(stage_3_workspace, 1) AS HUGEINT) OR ((2 * (CAST((stage_3_workspace - stage_4_project) AS HUGEINT) * 1000 - (CAST((stage_3_workspace - stage_4_project) AS HUGEINT) * 1000 // CAST(greatest(stage_3_workspace, 1) AS HUGEINT)) * CAST(greatest(stage_3_workspace, 1) AS HUGEINT))) = CAST(greatest(stage_3_workspace, 1) AS HUGEINT) AND (CAST((stage_3_workspace - stage_4_project) AS HUGEINT) * 1000 // CAST(greatest(stage_3_workspace, 1) AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 10 END) AS drop_3_to_4_pct, CAST(stage_5_invite AS BIGINT) AS stage_5_invite, (CASE WHEN (greatest(stage_4_project, 1)) = 0 OR (greatest(stage_4_project, 1)) IS NULL THEN NULL ELSE CAST((CAST((stage_4_project - stage_5_invite) AS HUGEINT) * 1000 // CAST(greatest(stage_4_project, 1) AS HUGEINT)) + CASE WHEN (2 * (CAST((stage_4_project - stage_5_invite) AS HUGEINT) * 1000 - (CAST((stage_4_project - stage_5_invite) AS HUGEINT) * 1000 // CAST(greatest(stage_4_project, 1) AS HUGEINT)) * CAST(greatest(stage_4_project, 1) AS HUGEINT))) > CAST(greatest(stage_4_project, 1) AS HUGEINT) OR ((2 * (CAST((stage_4_project - stage_5_invite) AS HUGEINT) * 1000 - (CAST((stage_4_project - stage_5_invite) AS HUGEINT) * 1000 // CAST(greatest(stage_4_project, 1) AS HUGEINT)) * CAST(greatest(stage_4_project, 1) AS HUGEINT))) = CAST(greatest(stage_4_project, 1) AS HUGEINT) AND (CAST((stage_4_project - stage_5_invite) AS HUGEINT) * 1000 // CAST(greatest(stage_4_project, 1) AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 10 END) AS drop_4_to_5_pct FROM c WHERE total > 0
