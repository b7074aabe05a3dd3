-- The log after appending one entry per accepted manifest (in manifest_id
-- order, after every stored entry) and keeping the 500 newest: position 1 is
-- the newest; manifest entries carry their id.
WITH me AS (
WITH m AS (
  SELECT manifest_id, captured_at, node, stanza, backup_type, info_json AS info, json_valid(info_json) AS ok
  FROM backup_manifests),
r AS (
  SELECT *, CASE WHEN ok THEN (CASE WHEN json_type(info) = 'ARRAY' THEN json_extract(info, '$[0]') ELSE CAST(info AS JSON) END) END AS root
  FROM m),
b AS (SELECT *, json_type(root, '$.backup') AS backup_t FROM r),
l AS (
  SELECT *,
    CASE WHEN backup_t = 'ARRAY' AND json_type(root, '$.backup[0].backup') = 'ARRAY' THEN json_extract(root, '$.backup[0].backup[*]')
         WHEN backup_t = 'OBJECT' AND json_type(root, '$.backup.backup') = 'ARRAY' THEN json_extract(root, '$.backup.backup[*]') END AS first,
    CASE WHEN backup_t = 'ARRAY' THEN flatten(list_transform(json_extract(root, '$.backup[*]'),
         lambda e: CASE WHEN json_type(e, '$.backup') = 'ARRAY' THEN json_extract(e, '$.backup[*]') ELSE CAST([] AS JSON[]) END)) END AS joined
  FROM b),
i AS (
  SELECT *, CASE WHEN len(first) > 0 THEN first WHEN backup_t = 'ARRAY' THEN joined ELSE CAST([] AS JSON[]) END AS items
  FROM l WHERE ok),
lastb AS (SELECT *, items[len(items)] AS last FROM i WHERE len(items) > 0 AND backup_type IN ('full', 'diff', 'incr')),
w AS (
  SELECT *, json_extract_string(last, '$.timestamp.stop') AS stop,
    TRY_CAST(json_extract_string(last, '$.timestamp."stop-epoch"') AS BIGINT) AS ep
  FROM lastb)
SELECT manifest_id,
  CASE WHEN coalesce(stop, '') <> '' THEN timezone('UTC', TRY_CAST(
         CASE WHEN regexp_matches(stop, '[T ]\d{2}:\d{2}.*([Zz]|[+-]\d{2}(:?\d{2})?)$') THEN stop ELSE stop || '+00:00' END
         AS TIMESTAMPTZ))
       WHEN coalesce(ep, 0) <> 0 THEN timezone('UTC', to_timestamp(ep))
       ELSE timezone('UTC', captured_at) END AS "when",
  node, stanza, 'catalog' AS dbname, backup_type AS type, json_extract_string(last, '$.label') AS label,
  CASE WHEN regexp_matches(json_extract_string(last, '$.repo1."backup-set-size"'), '(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$') THEN TRY_CAST(round_even(TRY_CAST(regexp_extract(json_extract_string(last, '$.repo1."backup-set-size"'), '(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$', 1) AS DECIMAL(38, 10)) * CASE upper(regexp_extract(json_extract_string(last, '$.repo1."backup-set-size"'), '(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$', 2)) WHEN 'B' THEN 1 WHEN 'KB' THEN 1024 WHEN 'MB' THEN 1048576 WHEN 'GB' THEN 1073741824 WHEN 'TB' THEN 1099511627776 END, 0) AS BIGINT) END AS repo_size_bytes,
  CASE WHEN regexp_matches(json_extract_string(last, '$."database-backup-size"'), '(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$') THEN TRY_CAST(round_even(TRY_CAST(regexp_extract(json_extract_string(last, '$."database-backup-size"'), '(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$', 1) AS DECIMAL(38, 10)) * CASE upper(regexp_extract(json_extract_string(last, '$."database-backup-size"'), '(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$', 2)) WHEN 'B' THEN 1 WHEN 'KB' THEN 1024 WHEN 'MB' THEN 1048576 WHEN 'GB' THEN 1073741824 WHEN 'TB' THEN 1099511627776 END, 0) AS BIGINT) END AS db_backup_bytes,
  CAST(NULL AS DOUBLE) AS duration_sec,
  json_extract_string(last, '$.wal.start') AS wal_start, json_extract_string(last, '$.wal.stop') AS wal_stop,
  'sim' AS notes
FROM w
),
ids AS (
  SELECT manifest_id,
    CAST(CAST(trunc(epoch("when")) AS BIGINT) AS VARCHAR) || ':' ||
      CASE WHEN coalesce(label, '') <> '' THEN label ELSE type END AS id
  FROM me),
all_entries AS (
  SELECT 1 AS src, manifest_id AS ref, id FROM ids
  UNION ALL
  SELECT 0 AS src, seq AS ref, CAST(NULL AS VARCHAR) AS id FROM log_entries),
kept AS (SELECT * FROM all_entries ORDER BY src DESC, ref DESC LIMIT 500)
SELECT CAST(row_number() OVER (ORDER BY src DESC, ref DESC) AS INTEGER) AS position,
  CASE WHEN src = 1 THEN 'manifest' ELSE 'stored' END AS source, ref, id
FROM kept
