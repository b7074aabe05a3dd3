-- Rating feed rows whose raw title id is the id of a stored title.  A title
-- is stored when its raw id has 1 to 20 characters and its row breaks no
-- type, length or range rule on the way in.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
t AS (
  SELECT tconst,
    CASE WHEN trim(titleType, w) IN ('\N', '') THEN NULL ELSE trim(titleType, w) END AS tt,
    CASE WHEN trim(startYear, w) IN ('\N', '') THEN NULL ELSE trim(startYear, w) END AS sy,
    CASE WHEN trim(endYear, w) IN ('\N', '') THEN NULL ELSE trim(endYear, w) END AS ey,
    CASE WHEN trim(runtimeMinutes, w) IN ('\N', '') THEN NULL ELSE trim(runtimeMinutes, w) END AS rt
  FROM title_feed, ws),
ti AS (
  SELECT tconst, tt,
    regexp_matches(sy, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') AS sy_i,
    TRY_CAST(translate(replace(sy, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) AS syv,
    regexp_matches(ey, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') AS ey_i,
    TRY_CAST(translate(replace(ey, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) AS eyv,
    regexp_matches(rt, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') AS rt_i,
    TRY_CAST(translate(replace(rt, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) AS rtv
  FROM t),
titles AS (
  SELECT DISTINCT tconst FROM ti
  WHERE length(tconst) BETWEEN 1 AND 20
    AND length(coalesce(tt, '\N')) <= 64
    AND NOT coalesce(sy_i AND (syv IS NULL OR syv NOT BETWEEN -32768 AND 32767), false)
    AND NOT coalesce(ey_i AND (eyv IS NULL OR eyv NOT BETWEEN -32768 AND 32767), false)
    AND NOT coalesce(rt_i AND (rtv IS NULL OR rtv NOT BETWEEN -2147483648 AND 2147483647), false))
SELECT line_no, tconst, averageRating, numVotes FROM rating_feed WHERE tconst IN (SELECT tconst FROM titles)
