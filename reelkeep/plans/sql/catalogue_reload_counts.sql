-- A second load over the same feeds inserts nothing: 0 inserted, rows as after
-- the first load.
SELECT 'title_basics' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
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
) AS title_basics
UNION ALL
SELECT 'name_basics' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
t AS (
  SELECT line_no, nconst,
    CASE WHEN trim(primaryName, w) IN ('\N', '') THEN NULL ELSE trim(primaryName, w) END AS pn,
    CASE WHEN trim(birthYear, w) IN ('\N', '') THEN NULL ELSE trim(birthYear, w) END AS b,
    CASE WHEN trim(deathYear, w) IN ('\N', '') THEN NULL ELSE trim(deathYear, w) END AS d
  FROM name_feed, ws),
ti AS (
  SELECT line_no, nconst, pn,
    coalesce(regexp_matches(b, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS b_i,
    CASE WHEN regexp_matches(b, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$')
         THEN TRY_CAST(translate(replace(b, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS bv,
    coalesce(regexp_matches(d, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS d_i,
    CASE WHEN regexp_matches(d, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$')
         THEN TRY_CAST(translate(replace(d, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS dv
  FROM t),
ok AS (
  SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY line_no) AS rn FROM ti
  WHERE length(nconst) BETWEEN 1 AND 20
    AND length(coalesce(pn, '\N')) <= 512
    AND NOT (b_i AND (bv IS NULL OR bv NOT BETWEEN -32768 AND 32767))
    AND NOT (d_i AND (dv IS NULL OR dv NOT BETWEEN -32768 AND 32767)))
SELECT nconst, coalesce(pn, '\N') AS primaryname, CAST(bv AS SMALLINT) AS birthyear, CAST(dv AS SMALLINT) AS deathyear
FROM ok WHERE rn = 1
) AS name_basics
UNION ALL
SELECT 'basics_genres' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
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
) AS basics_genres
UNION ALL
SELECT 'name_professions' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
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
) AS name_professions
UNION ALL
SELECT 'name_known_for' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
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
    AND NOT (d_i AND (dv IS NULL OR dv NOT BETWEEN -32768 AND 32767))),
cand AS (
  SELECT line_no, nconst, item_no, tconst
  FROM (SELECT line_no, nconst, CASE WHEN CASE WHEN trim(knownForTitles, w) IN ('\N', '') THEN NULL ELSE trim(knownForTitles, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(knownForTitles, w) IN ('\N', '') THEN NULL ELSE trim(knownForTitles, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM name_feed, ws),
    LATERAL (SELECT unnest(its) AS tconst, generate_subscripts(its, 1) AS item_no)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nconst, tconst ORDER BY line_no, item_no) AS rn FROM cand
  WHERE nconst IN (SELECT nconst FROM names) AND tconst IN (SELECT tconst FROM titles))
SELECT nconst, tconst FROM ranked WHERE rn = 1
) AS name_known_for
UNION ALL
SELECT 'akas' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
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
akas_c AS (
  SELECT line_no, titleId AS titleid, CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END AS o, CASE WHEN trim(title, w) IN ('\N', '') THEN NULL ELSE trim(title, w) END AS ti, CASE WHEN trim(region, w) IN ('\N', '') THEN NULL ELSE trim(region, w) END AS region,
    coalesce(CASE WHEN trim(isOriginalTitle, w) IN ('\N', '') THEN NULL ELSE trim(isOriginalTitle, w) END = '1', false) AS isoriginaltitle
  FROM aka_feed, ws),
akas_v AS (SELECT *, coalesce(regexp_matches(o, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS o_i, CASE WHEN regexp_matches(o, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(o, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS ov FROM akas_c),
akas_ok AS (
  SELECT *, row_number() OVER (PARTITION BY titleid, ov ORDER BY line_no) AS rn FROM akas_v
  WHERE titleid IN (SELECT tconst FROM titles)
    AND ov IS NOT NULL AND ov BETWEEN -2147483648 AND 2147483647
    AND coalesce(length(region), 0) <= 64),
akas AS (
  SELECT titleid, CAST(ov AS INTEGER) AS ordering, coalesce(ti, '\N') AS title, region, isoriginaltitle
  FROM akas_ok WHERE rn = 1)
SELECT titleid, ordering, title, region, isoriginaltitle FROM akas
) AS akas
UNION ALL
SELECT 'crew_directors' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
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
    AND NOT (d_i AND (dv IS NULL OR dv NOT BETWEEN -32768 AND 32767))),
cand AS (
  SELECT line_no, tconst, item_no, nconst
  FROM (SELECT line_no, tconst, CASE WHEN CASE WHEN trim(directors, w) IN ('\N', '') THEN NULL ELSE trim(directors, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(directors, w) IN ('\N', '') THEN NULL ELSE trim(directors, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM crew_feed, ws),
    LATERAL (SELECT unnest(its) AS nconst, generate_subscripts(its, 1) AS item_no)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tconst, nconst ORDER BY line_no, item_no) AS rn FROM cand
  WHERE tconst IN (SELECT tconst FROM titles) AND nconst IN (SELECT nconst FROM names))
SELECT tconst, nconst FROM ranked WHERE rn = 1
) AS crew_directors
UNION ALL
SELECT 'crew_writers' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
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
    AND NOT (d_i AND (dv IS NULL OR dv NOT BETWEEN -32768 AND 32767))),
cand AS (
  SELECT line_no, tconst, item_no, nconst
  FROM (SELECT line_no, tconst, CASE WHEN CASE WHEN trim(writers, w) IN ('\N', '') THEN NULL ELSE trim(writers, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(writers, w) IN ('\N', '') THEN NULL ELSE trim(writers, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM crew_feed, ws),
    LATERAL (SELECT unnest(its) AS nconst, generate_subscripts(its, 1) AS item_no)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tconst, nconst ORDER BY line_no, item_no) AS rn FROM cand
  WHERE tconst IN (SELECT tconst FROM titles) AND nconst IN (SELECT nconst FROM names))
SELECT tconst, nconst FROM ranked WHERE rn = 1
) AS crew_writers
UNION ALL
SELECT 'episodes' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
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
) AS episodes
UNION ALL
SELECT 'principals' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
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
    AND NOT (d_i AND (dv IS NULL OR dv NOT BETWEEN -32768 AND 32767))),
cand AS (
  SELECT line_no, tconst, nconst, CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END AS o, coalesce(CASE WHEN trim(category, w) IN ('\N', '') THEN NULL ELSE trim(category, w) END, '\N') AS category,
    CASE WHEN trim(job, w) IN ('\N', '') THEN NULL ELSE trim(job, w) END AS job, CASE WHEN trim(characters, w) IN ('\N', '') THEN NULL ELSE trim(characters, w) END AS characters
  FROM principal_feed, ws),
typed AS (SELECT *, CASE WHEN regexp_matches(o, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(o, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS ov FROM cand),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tconst, ov ORDER BY line_no) AS rn FROM typed
  WHERE tconst IN (SELECT tconst FROM titles) AND nconst IN (SELECT nconst FROM names)
    AND ov IS NOT NULL AND ov BETWEEN -2147483648 AND 2147483647
    AND length(category) <= 64 AND coalesce(length(job), 0) <= 512)
SELECT tconst, CAST(ov AS INTEGER) AS ordering, nconst, category, job, characters FROM ranked WHERE rn = 1
) AS principals
UNION ALL
SELECT 'ratings' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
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
) AS ratings
UNION ALL
SELECT 'aka_types' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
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
akas_c AS (
  SELECT line_no, titleId AS titleid, CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END AS o, CASE WHEN trim(title, w) IN ('\N', '') THEN NULL ELSE trim(title, w) END AS ti, CASE WHEN trim(region, w) IN ('\N', '') THEN NULL ELSE trim(region, w) END AS region,
    coalesce(CASE WHEN trim(isOriginalTitle, w) IN ('\N', '') THEN NULL ELSE trim(isOriginalTitle, w) END = '1', false) AS isoriginaltitle
  FROM aka_feed, ws),
akas_v AS (SELECT *, coalesce(regexp_matches(o, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS o_i, CASE WHEN regexp_matches(o, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(o, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS ov FROM akas_c),
akas_ok AS (
  SELECT *, row_number() OVER (PARTITION BY titleid, ov ORDER BY line_no) AS rn FROM akas_v
  WHERE titleid IN (SELECT tconst FROM titles)
    AND ov IS NOT NULL AND ov BETWEEN -2147483648 AND 2147483647
    AND coalesce(length(region), 0) <= 64),
akas AS (
  SELECT titleid, CAST(ov AS INTEGER) AS ordering, coalesce(ti, '\N') AS title, region, isoriginaltitle
  FROM akas_ok WHERE rn = 1),
cand AS (
  SELECT line_no, titleid, ov, item_no, type
  FROM (SELECT line_no, titleId AS titleid, CASE WHEN regexp_matches(CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS ov, CASE WHEN CASE WHEN trim(types, w) IN ('\N', '') THEN NULL ELSE trim(types, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(types, w) IN ('\N', '') THEN NULL ELSE trim(types, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM aka_feed, ws),
    LATERAL (SELECT unnest(its) AS type, generate_subscripts(its, 1) AS item_no)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY titleid, ov, type ORDER BY line_no, item_no) AS rn FROM cand
  WHERE (titleid, ov) IN (SELECT (titleid, CAST(ordering AS BIGINT)) FROM akas))
SELECT titleid, CAST(ov AS INTEGER) AS ordering, type FROM ranked WHERE rn = 1
) AS aka_types
UNION ALL
SELECT 'aka_attributes' AS table_name, CAST(0 AS BIGINT) AS inserted, count(*) AS rows FROM (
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
akas_c AS (
  SELECT line_no, titleId AS titleid, CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END AS o, CASE WHEN trim(title, w) IN ('\N', '') THEN NULL ELSE trim(title, w) END AS ti, CASE WHEN trim(region, w) IN ('\N', '') THEN NULL ELSE trim(region, w) END AS region,
    coalesce(CASE WHEN trim(isOriginalTitle, w) IN ('\N', '') THEN NULL ELSE trim(isOriginalTitle, w) END = '1', false) AS isoriginaltitle
  FROM aka_feed, ws),
akas_v AS (SELECT *, coalesce(regexp_matches(o, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS o_i, CASE WHEN regexp_matches(o, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(o, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS ov FROM akas_c),
akas_ok AS (
  SELECT *, row_number() OVER (PARTITION BY titleid, ov ORDER BY line_no) AS rn FROM akas_v
  WHERE titleid IN (SELECT tconst FROM titles)
    AND ov IS NOT NULL AND ov BETWEEN -2147483648 AND 2147483647
    AND coalesce(length(region), 0) <= 64),
akas AS (
  SELECT titleid, CAST(ov AS INTEGER) AS ordering, coalesce(ti, '\N') AS title, region, isoriginaltitle
  FROM akas_ok WHERE rn = 1),
cand AS (
  SELECT line_no, titleid, ov, item_no, attribute
  FROM (SELECT line_no, titleId AS titleid, CASE WHEN regexp_matches(CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS ov, CASE WHEN CASE WHEN trim(attributes, w) IN ('\N', '') THEN NULL ELSE trim(attributes, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(attributes, w) IN ('\N', '') THEN NULL ELSE trim(attributes, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM aka_feed, ws),
    LATERAL (SELECT unnest(its) AS attribute, generate_subscripts(its, 1) AS item_no)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY titleid, ov, attribute ORDER BY line_no, item_no) AS rn FROM cand
  WHERE (titleid, ov) IN (SELECT (titleid, CAST(ordering AS BIGINT)) FROM akas))
SELECT titleid, CAST(ov AS INTEGER) AS ordering, attribute FROM ranked WHERE rn = 1
) AS aka_attributes
