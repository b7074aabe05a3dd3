-- The 50 newest of the 500 newest stored entries, then only those whose payload
-- is a JSON object with string id, node, stanza, dbname and type and an ISO
-- 8601 when (space or T, offset allowed); WAL fields are not shown.
WITH n AS (SELECT seq, payload FROM log_entries ORDER BY seq DESC LIMIT 500),
t AS (SELECT seq, payload, json_valid(payload) AS ok FROM n ORDER BY seq DESC LIMIT 50),
f AS (
  SELECT seq, payload,
    coalesce(CASE WHEN ok THEN json_type(payload) END = 'OBJECT', false) AS is_obj,
    CASE WHEN ok THEN json_type(payload, '$.id') END AS id_t,
    CASE WHEN ok THEN json_type(payload, '$.node') END AS node_t,
    CASE WHEN ok THEN json_type(payload, '$.stanza') END AS stanza_t,
    CASE WHEN ok THEN json_type(payload, '$.dbname') END AS dbname_t,
    CASE WHEN ok THEN json_type(payload, '$.type') END AS type_t,
    CASE WHEN ok THEN json_type(payload, '$.when') END AS when_t,
    CASE WHEN ok THEN json_extract_string(payload, '$.when') END AS when_s
  FROM t),
w AS (
  SELECT *,
    CASE WHEN when_t = 'VARCHAR'
              AND regexp_matches(when_s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$')
         THEN timezone('UTC', TRY_CAST(
              CASE WHEN regexp_matches(when_s, '[T ]\d{2}:\d{2}.*([Zz]|[+-]\d{2}(:?\d{2})?)$') THEN when_s
                   ELSE when_s || '+00:00' END AS TIMESTAMPTZ)) END AS w
  FROM f)
SELECT seq, json_extract_string(payload, '$.id') AS id, w AS "when",
  json_extract_string(payload, '$.node') AS node, json_extract_string(payload, '$.stanza') AS stanza,
  json_extract_string(payload, '$.dbname') AS dbname, json_extract_string(payload, '$.type') AS type,
  json_extract_string(payload, '$.label') AS label,
  TRY_CAST(json_extract_string(payload, '$.repo_size_bytes') AS BIGINT) AS repo_size_bytes,
  TRY_CAST(json_extract_string(payload, '$.db_backup_bytes') AS BIGINT) AS db_backup_bytes,
  TRY_CAST(json_extract_string(payload, '$.duration_sec') AS DOUBLE) AS duration_sec,
  json_extract_string(payload, '$.notes') AS notes
FROM w
WHERE is_obj AND id_t = 'VARCHAR' AND node_t = 'VARCHAR' AND stanza_t = 'VARCHAR' AND dbname_t = 'VARCHAR'
  AND type_t = 'VARCHAR' AND w IS NOT NULL
