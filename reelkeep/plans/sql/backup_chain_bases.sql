-- For each recorded full, diff or incr entry, ordered by when then seq within
-- its stanza: a diff restores from the latest earlier full, an incr from the
-- entry just before it; chain_ok is false when that entry is missing.
WITH e AS (
WITH p AS (SELECT post_id, received_at, body, json_valid(body) AS ok FROM backup_posts),
f AS (
  SELECT post_id, received_at, body,
    coalesce(CASE WHEN ok THEN json_type(body) END = 'OBJECT', false) AS is_obj,
    CASE WHEN ok THEN json_type(body, '$.when') END AS when_t,
    CASE WHEN ok THEN json_extract_string(body, '$.when') END AS when_s,
    CASE WHEN ok THEN json_type(body, '$.node') END AS node_t,
    CASE WHEN ok THEN json_type(body, '$.stanza') END AS stanza_t,
    CASE WHEN ok THEN json_type(body, '$.dbname') END AS dbname_t,
    CASE WHEN ok THEN json_type(body, '$.type') END AS type_t,
    CASE WHEN ok THEN json_type(body, '$.label') END AS label_t,
    CASE WHEN ok THEN json_type(body, '$.wal_start') END AS wal_start_t,
    CASE WHEN ok THEN json_type(body, '$.wal_stop') END AS wal_stop_t,
    CASE WHEN ok THEN json_type(body, '$.notes') END AS notes_t,
    CASE WHEN ok THEN json_type(body, '$.repo_size_bytes') END AS repo_t,
    CASE WHEN ok THEN json_type(body, '$.db_backup_bytes') END AS db_t,
    CASE WHEN ok THEN json_type(body, '$.duration_sec') END AS dur_t
  FROM p),
t AS (
  SELECT *,
    CASE WHEN when_t IS NULL THEN timezone('UTC', received_at)
         WHEN when_t = 'VARCHAR'
              AND regexp_matches(when_s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$')
         THEN timezone('UTC', TRY_CAST(
              CASE WHEN regexp_matches(when_s, '([Zz]|[+-]\d{2}(:?\d{2})?)$') AND regexp_matches(when_s, '[T ]\d{2}:\d{2}.*([Zz]|[+-]\d{2}(:?\d{2})?)$')
                   THEN when_s ELSE when_s || '+00:00' END AS TIMESTAMPTZ)) END AS w
  FROM f),
a AS (
  SELECT * FROM t
  WHERE is_obj AND node_t = 'VARCHAR' AND stanza_t = 'VARCHAR' AND dbname_t = 'VARCHAR' AND type_t = 'VARCHAR'
    AND (when_t IS NULL OR w IS NOT NULL)
    AND coalesce(label_t, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(wal_start_t, 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(wal_stop_t, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(notes_t, 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(repo_t, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND coalesce(db_t, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(dur_t, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT post_id AS seq,
  CAST(CAST(trunc(epoch(w)) AS BIGINT) AS VARCHAR) || ':' ||
    CASE WHEN coalesce(json_extract_string(body, '$.label'), '') <> '' THEN json_extract_string(body, '$.label')
         ELSE json_extract_string(body, '$.type') END AS id,
  w AS "when",
  json_extract_string(body, '$.node') AS node, json_extract_string(body, '$.stanza') AS stanza,
  json_extract_string(body, '$.dbname') AS dbname, json_extract_string(body, '$.type') AS type,
  json_extract_string(body, '$.label') AS label,
  CAST(json_extract_string(body, '$.repo_size_bytes') AS BIGINT) AS repo_size_bytes,
  CAST(json_extract_string(body, '$.db_backup_bytes') AS BIGINT) AS db_backup_bytes,
  CAST(json_extract_string(body, '$.duration_sec') AS DOUBLE) AS duration_sec,
  json_extract_string(body, '$.wal_start') AS wal_start, json_extract_string(body, '$.wal_stop') AS wal_stop,
  json_extract_string(body, '$.notes') AS notes
FROM a
),
c AS (SELECT seq, stanza, type, "when" FROM e WHERE type IN ('full', 'diff', 'incr')),
b AS (
  SELECT seq, stanza, type, "when",
    CASE WHEN type = 'diff' THEN last(CASE WHEN type = 'full' THEN seq END IGNORE NULLS) OVER (
           PARTITION BY stanza ORDER BY "when", seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         WHEN type = 'incr' THEN lag(seq) OVER (PARTITION BY stanza ORDER BY "when", seq) END AS base_seq
  FROM c)
SELECT seq, stanza, type, "when", base_seq, type = 'full' OR base_seq IS NOT NULL AS chain_ok FROM b
