-- The title table a load stores: required text cleaned or the null marker,
-- the adult flag, years and runtime as integers; rows breaking a length or
-- range rule set aside; the first line per raw title id wins.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
t AS (
  SELECT line_no, tconst,
    CASE WHEN trim(titleType, w) IN ('\N', '') THEN NULL ELSE trim(titleType, w) END AS tt,
    CASE WHEN trim(primaryTitle, w) IN ('\N', '') THEN NULL ELSE trim(primaryTitle, w) END AS pt,
    CASE WHEN trim(originalTitle, w) IN ('\N', '') THEN NULL ELSE trim(originalTitle, w) END AS ot,
    CASE WHEN trim(isAdult, w) IN ('\N', '') THEN NULL ELSE trim(isAdult, w) END AS ia,
    CASE WHEN trim(startYear, w) IN ('\N', '') THEN NULL ELSE trim(startYear, w) END AS sy,
    CASE WHEN trim(endYear, w) IN ('\N', '') THEN NULL ELSE trim(endYear, w) END AS ey,
    CASE WHEN trim(runtimeMinutes, w) IN ('\N', '') THEN NULL ELSE trim(runtimeMinutes, w) END AS rt
  FROM title_feed, ws),
ti AS (
  SELECT line_no, tconst, tt, pt, ot, ia,
    coalesce(regexp_matches(sy, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS sy_i,
    CASE WHEN regexp_matches(sy, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$')
         THEN TRY_CAST(translate(replace(sy, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS syv,
    coalesce(regexp_matches(ey, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS ey_i,
    CASE WHEN regexp_matches(ey, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$')
         THEN TRY_CAST(translate(replace(ey, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS eyv,
    coalesce(regexp_matches(rt, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS rt_i,
    CASE WHEN regexp_matches(rt, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$')
         THEN TRY_CAST(translate(replace(rt, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS rtv
  FROM t),
ok AS (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY line_no) AS rn FROM ti
  WHERE length(tconst) BETWEEN 1 AND 20
    AND length(coalesce(tt, '\N')) <= 64
    AND NOT (sy_i AND (syv IS NULL OR syv NOT BETWEEN -32768 AND 32767))
    AND NOT (ey_i AND (eyv IS NULL OR eyv NOT BETWEEN -32768 AND 32767))
    AND NOT (rt_i AND (rtv IS NULL OR rtv NOT BETWEEN -2147483648 AND 2147483647)))
SELECT tconst, coalesce(tt, '\N') AS titletype, coalesce(pt, '\N') AS primarytitle,
  coalesce(ot, '\N') AS originaltitle, coalesce(ia = '1', false) AS isadult,
  CAST(syv AS SMALLINT) AS startyear, CAST(eyv AS SMALLINT) AS endyear, CAST(rtv AS INTEGER) AS runtimeminutes
FROM ok WHERE rn = 1
