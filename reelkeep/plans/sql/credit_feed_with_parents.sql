-- Credit feed rows whose raw title id and raw person id are both stored.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
titles_t AS (
  SELECT line_no, tconst, CASE WHEN trim(titleType, w) IN ('\N', '') THEN NULL ELSE trim(titleType, w) END AS tt, CASE WHEN trim(startYear, w) IN ('\N', '') THEN NULL ELSE trim(startYear, w) END AS sy, CASE WHEN trim(endYear, w) IN ('\N', '') THEN NULL ELSE trim(endYear, w) END AS ey,
    CASE WHEN trim(runtimeMinutes, w) IN ('\N', '') THEN NULL ELSE trim(runtimeMinutes, w) END AS rt
  FROM title_feed, ws),
titles_i AS (
  SELECT line_no, tconst, tt, coalesce(regexp_matches(sy, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS sy_i, CASE WHEN regexp_matches(sy, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(sy, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS syv, coalesce(regexp_matches(ey, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS ey_i,
    CASE WHEN regexp_matches(ey, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(ey, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS eyv, coalesce(regexp_matches(rt, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS rt_i, CASE WHEN regexp_matches(rt, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(rt, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS rtv
  FROM titles_t),
titles AS (
  SELECT DISTINCT tconst FROM titles_i
  WHERE length(tconst) BETWEEN 1 AND 20 AND length(coalesce(tt, '\N')) <= 64
    AND NOT (sy_i AND (syv IS NULL OR syv NOT BETWEEN -32768 AND 32767))
    AND NOT (ey_i AND (eyv IS NULL OR eyv NOT BETWEEN -32768 AND 32767))
    AND NOT (rt_i AND (rtv IS NULL OR rtv NOT BETWEEN -2147483648 AND 2147483647))),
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
    AND NOT (d_i AND (dv IS NULL OR dv NOT BETWEEN -32768 AND 32767)))
SELECT * FROM principal_feed WHERE tconst IN (SELECT tconst FROM titles) AND nconst IN (SELECT nconst FROM names)
