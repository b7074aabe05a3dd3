-- The episode table a load stores: episodes that are stored titles whose cleaned
-- series id is a stored title (a null series passes the check, then breaks NOT
-- NULL); season and episode numbers within 32 bits; first line per episode wins.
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
cand AS (
  SELECT line_no, 0 AS item_no, tconst, CASE WHEN trim(parentTconst, w) IN ('\N', '') THEN NULL ELSE trim(parentTconst, w) END AS parenttconst,
    CASE WHEN trim(seasonNumber, w) IN ('\N', '') THEN NULL ELSE trim(seasonNumber, w) END AS s, CASE WHEN trim(episodeNumber, w) IN ('\N', '') THEN NULL ELSE trim(episodeNumber, w) END AS e
  FROM episode_feed, ws),
typed AS (SELECT *, coalesce(regexp_matches(s, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS s_i, CASE WHEN regexp_matches(s, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(s, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS sv, coalesce(regexp_matches(e, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS e_i, CASE WHEN regexp_matches(e, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(e, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS ev FROM cand),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY line_no) AS rn FROM typed
  WHERE tconst IN (SELECT tconst FROM titles) AND parenttconst IN (SELECT tconst FROM titles)
    AND NOT (s_i AND (sv IS NULL OR sv NOT BETWEEN -2147483648 AND 2147483647))
    AND NOT (e_i AND (ev IS NULL OR ev NOT BETWEEN -2147483648 AND 2147483647)))
SELECT tconst, parenttconst, CAST(sv AS INTEGER) AS seasonnumber, CAST(ev AS INTEGER) AS episodenumber
FROM ranked WHERE rn = 1
