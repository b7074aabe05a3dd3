-- One row with the row counts of the title, ratings and genre tables.
SELECT (SELECT count(*) FROM (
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
) AS t) AS cnt_title_basics,
  (SELECT count(*) FROM (
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
t AS (
  SELECT line_no, tconst,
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
    AND NOT coalesce(rt_i AND (rtv IS NULL OR rtv NOT BETWEEN -2147483648 AND 2147483647), false)),
r AS (
  SELECT line_no, tconst,
    CASE WHEN trim(averageRating, w) IN ('\N', '') THEN NULL ELSE trim(averageRating, w) END AS ar,
    CASE WHEN trim(numVotes, w) IN ('\N', '') THEN NULL ELSE trim(numVotes, w) END AS nv
  FROM rating_feed, ws),
rv AS (
  SELECT line_no, tconst,
    coalesce(regexp_matches(ar, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
             OR regexp_matches(lower(ar), '^[+-]?(inf|infinity)$'), false) AS ar_num,
    CASE WHEN regexp_matches(ar, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         THEN round(TRY_CAST(ar AS DECIMAL(38, 30)), 1) END AS arv,
    coalesce(regexp_matches(nv, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS nv_i,
    TRY_CAST(translate(replace(nv, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) AS nvv
  FROM r),
ok AS (
  SELECT rv.*, row_number() OVER (PARTITION BY rv.tconst ORDER BY line_no) AS rn
  FROM rv JOIN titles USING (tconst)
  WHERE NOT (ar_num AND (arv IS NULL OR abs(arv) >= 100))
    AND NOT (nv_i AND (nvv IS NULL OR nvv NOT BETWEEN -2147483648 AND 2147483647)))
SELECT tconst,
  CAST(CASE WHEN arv IS NOT NULL AND abs(arv) < 100 THEN arv ELSE 0 END AS DECIMAL(3, 1)) AS averagerating,
  CAST(CASE WHEN nv_i THEN nvv ELSE 0 END AS INTEGER) AS numvotes
FROM ok WHERE rn = 1
) AS r) AS cnt_ratings,
  (SELECT count(*) FROM (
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
  SELECT line_no, tconst, primarytitle, item_no, genre
  FROM (SELECT line_no, tconst, coalesce(CASE WHEN trim(primaryTitle, w) IN ('\N', '') THEN NULL ELSE trim(primaryTitle, w) END, '\N') AS primarytitle, CASE WHEN CASE WHEN trim(genres, w) IN ('\N', '') THEN NULL ELSE trim(genres, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(genres, w) IN ('\N', '') THEN NULL ELSE trim(genres, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM title_feed, ws),
    LATERAL (SELECT unnest(its) AS genre, generate_subscripts(its, 1) AS item_no)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tconst, genre ORDER BY line_no, item_no) AS rn FROM cand
  WHERE tconst IN (SELECT tconst FROM titles) AND length(genre) <= 64)
SELECT tconst, primarytitle, genre FROM ranked WHERE rn = 1
) AS g) AS cnt_basics_genres
