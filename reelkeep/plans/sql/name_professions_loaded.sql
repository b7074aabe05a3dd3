-- The profession table a load stores: one row per item of every person line's
-- profession list, for stored people; professions of at most 64 characters.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
names_t AS (
  SELECT nconst, CASE WHEN trim(primaryName, w) IN ('\N', '') THEN NULL ELSE trim(primaryName, w) END AS pn, CASE WHEN trim(birthYear, w) IN ('\N', '') THEN NULL ELSE trim(birthYear, w) END AS b, CASE WHEN trim(deathYear, w) IN ('\N', '') THEN NULL ELSE trim(deathYear, w) END AS d
  FROM name_feed, ws),
names_i AS (
  SELECT nconst, pn, coalesce(regexp_matches(b, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS b_i, CASE WHEN regexp_matches(b, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(b, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS bv, coalesce(regexp_matches(d, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS d_i, CASE WHEN regexp_matches(d, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(d, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS dv
  FROM names_t),
names AS (
  SELECT DISTINCT nconst FROM names_i
  WHERE length(nconst) BETWEEN 1 AND 20 AND length(coalesce(pn, '\N')) <= 512
    AND NOT (b_i AND (bv IS NULL OR bv NOT BETWEEN -32768 AND 32767))
    AND NOT (d_i AND (dv IS NULL OR dv NOT BETWEEN -32768 AND 32767))),
cand AS (
  SELECT line_no, nconst, item_no, profession
  FROM (SELECT line_no, nconst, CASE WHEN CASE WHEN trim(primaryProfession, w) IN ('\N', '') THEN NULL ELSE trim(primaryProfession, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(primaryProfession, w) IN ('\N', '') THEN NULL ELSE trim(primaryProfession, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM name_feed, ws),
    LATERAL (SELECT unnest(its) AS profession, generate_subscripts(its, 1) AS item_no)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nconst, profession ORDER BY line_no, item_no) AS rn FROM cand
  WHERE nconst IN (SELECT nconst FROM names) AND length(profession) <= 64)
SELECT nconst, profession FROM ranked WHERE rn = 1
