-- Byte counts of every backup listed in each parseable manifest: the list is
-- backup[0].backup (or backup.backup when backup is an object; if empty, all
-- elements' lists joined); sizes like 12.5MB in base 1024, halves to even;
-- unit-less, malformed or petabyte sizes are null.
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
  FROM l WHERE ok)
SELECT manifest_id, CAST(item_no AS INTEGER) AS item_no,
  CASE WHEN regexp_matches(json_extract_string(item, '$."database-backup-size"'), '(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$') THEN TRY_CAST(round_even(TRY_CAST(regexp_extract(json_extract_string(item, '$."database-backup-size"'), '(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$', 1) AS DECIMAL(38, 10)) * CASE upper(regexp_extract(json_extract_string(item, '$."database-backup-size"'), '(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$', 2)) WHEN 'B' THEN 1 WHEN 'KB' THEN 1024 WHEN 'MB' THEN 1048576 WHEN 'GB' THEN 1073741824 WHEN 'TB' THEN 1099511627776 END, 0) AS BIGINT) END AS db_backup_bytes,
  CASE WHEN regexp_matches(json_extract_string(item, '$.repo1."backup-set-size"'), '(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$') THEN TRY_CAST(round_even(TRY_CAST(regexp_extract(json_extract_string(item, '$.repo1."backup-set-size"'), '(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$', 1) AS DECIMAL(38, 10)) * CASE upper(regexp_extract(json_extract_string(item, '$.repo1."backup-set-size"'), '(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$', 2)) WHEN 'B' THEN 1 WHEN 'KB' THEN 1024 WHEN 'MB' THEN 1048576 WHEN 'GB' THEN 1073741824 WHEN 'TB' THEN 1099511627776 END, 0) AS BIGINT) END AS repo_size_bytes
FROM i, LATERAL (SELECT unnest(items) AS item, generate_subscripts(items, 1) AS item_no)
