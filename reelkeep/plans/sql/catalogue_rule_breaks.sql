-- Every candidate row of the thirteen catalogue tables that passed its parent
-- check but breaks a column rule (not_null, length, range), once per broken rule;
-- list-derived rows carry their item position, others 0.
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
q_title AS (
  SELECT line_no, tconst, coalesce(CASE WHEN trim(titleType, w) IN ('\N', '') THEN NULL ELSE trim(titleType, w) END, '\N') AS tt, CASE WHEN trim(startYear, w) IN ('\N', '') THEN NULL ELSE trim(startYear, w) END AS sy,
    CASE WHEN trim(endYear, w) IN ('\N', '') THEN NULL ELSE trim(endYear, w) END AS ey, CASE WHEN trim(runtimeMinutes, w) IN ('\N', '') THEN NULL ELSE trim(runtimeMinutes, w) END AS rt FROM title_feed, ws),
q_title_v AS (
  SELECT *, coalesce(regexp_matches(sy, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS sy_i, CASE WHEN regexp_matches(sy, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(sy, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS syv, coalesce(regexp_matches(ey, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS ey_i, CASE WHEN regexp_matches(ey, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(ey, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS eyv,
    coalesce(regexp_matches(rt, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS rt_i, CASE WHEN regexp_matches(rt, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(rt, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS rtv FROM q_title),
q_name AS (
  SELECT line_no, nconst, coalesce(CASE WHEN trim(primaryName, w) IN ('\N', '') THEN NULL ELSE trim(primaryName, w) END, '\N') AS pn, CASE WHEN trim(birthYear, w) IN ('\N', '') THEN NULL ELSE trim(birthYear, w) END AS b,
    CASE WHEN trim(deathYear, w) IN ('\N', '') THEN NULL ELSE trim(deathYear, w) END AS d FROM name_feed, ws),
q_name_v AS (SELECT *, coalesce(regexp_matches(b, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS b_i, CASE WHEN regexp_matches(b, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(b, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS bv, coalesce(regexp_matches(d, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS d_i, CASE WHEN regexp_matches(d, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(d, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS dv FROM q_name),
q_genres AS (
  SELECT line_no, tconst, item_no, genre
  FROM (SELECT line_no, tconst, CASE WHEN CASE WHEN trim(genres, w) IN ('\N', '') THEN NULL ELSE trim(genres, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(genres, w) IN ('\N', '') THEN NULL ELSE trim(genres, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM title_feed, ws),
    LATERAL (SELECT unnest(its) AS genre, generate_subscripts(its, 1) AS item_no)),
q_prof AS (
  SELECT line_no, nconst, item_no, profession
  FROM (SELECT line_no, nconst, CASE WHEN CASE WHEN trim(primaryProfession, w) IN ('\N', '') THEN NULL ELSE trim(primaryProfession, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(primaryProfession, w) IN ('\N', '') THEN NULL ELSE trim(primaryProfession, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM name_feed, ws),
    LATERAL (SELECT unnest(its) AS profession, generate_subscripts(its, 1) AS item_no)),
q_akas AS (
  SELECT line_no, titleId AS titleid, CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END AS o, CASE WHEN trim(region, w) IN ('\N', '') THEN NULL ELSE trim(region, w) END AS region FROM aka_feed, ws),
q_akas_v AS (SELECT *, coalesce(regexp_matches(o, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS o_i, CASE WHEN regexp_matches(o, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(o, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS ov FROM q_akas),
q_ep AS (
  SELECT line_no, tconst, CASE WHEN trim(parentTconst, w) IN ('\N', '') THEN NULL ELSE trim(parentTconst, w) END AS parent, CASE WHEN trim(seasonNumber, w) IN ('\N', '') THEN NULL ELSE trim(seasonNumber, w) END AS s,
    CASE WHEN trim(episodeNumber, w) IN ('\N', '') THEN NULL ELSE trim(episodeNumber, w) END AS e FROM episode_feed, ws),
q_ep_v AS (SELECT *, coalesce(regexp_matches(s, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS s_i, CASE WHEN regexp_matches(s, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(s, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS sv, coalesce(regexp_matches(e, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS e_i, CASE WHEN regexp_matches(e, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(e, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS ev FROM q_ep),
q_pr AS (
  SELECT line_no, tconst, nconst, CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END AS o, coalesce(CASE WHEN trim(category, w) IN ('\N', '') THEN NULL ELSE trim(category, w) END, '\N') AS category,
    CASE WHEN trim(job, w) IN ('\N', '') THEN NULL ELSE trim(job, w) END AS job FROM principal_feed, ws),
q_pr_v AS (SELECT *, coalesce(regexp_matches(o, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS o_i, CASE WHEN regexp_matches(o, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(o, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS ov FROM q_pr),
q_rt AS (
  SELECT line_no, tconst, CASE WHEN trim(averageRating, w) IN ('\N', '') THEN NULL ELSE trim(averageRating, w) END AS a, CASE WHEN trim(numVotes, w) IN ('\N', '') THEN NULL ELSE trim(numVotes, w) END AS n FROM rating_feed, ws),
q_rt_v AS (
  SELECT *,
    CASE WHEN regexp_matches(a, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN round(TRY_CAST(a AS DECIMAL(38, 30)), 1) END AS av,
    coalesce(regexp_matches(a, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') OR regexp_matches(lower(a), '^[+-]?(inf|infinity)$'), false) AS a_num,
    coalesce(regexp_matches(n, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS n_i, CASE WHEN regexp_matches(n, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(n, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS nv
  FROM q_rt)
SELECT 'title_basics' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'tconst' AS column_name, 'length' AS rule FROM q_title_v WHERE (true) AND (length(tconst) = 0 OR length(tconst) > 20)
UNION ALL
SELECT 'title_basics' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'titletype' AS column_name, 'length' AS rule FROM q_title_v WHERE (true) AND length(tt) > 64
UNION ALL
SELECT 'title_basics' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'startyear' AS column_name, 'range' AS rule FROM q_title_v WHERE (true) AND (sy_i AND (syv IS NULL OR syv NOT BETWEEN -32768 AND 32767))
UNION ALL
SELECT 'title_basics' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'endyear' AS column_name, 'range' AS rule FROM q_title_v WHERE (true) AND (ey_i AND (eyv IS NULL OR eyv NOT BETWEEN -32768 AND 32767))
UNION ALL
SELECT 'title_basics' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'runtimeminutes' AS column_name, 'range' AS rule FROM q_title_v WHERE (true) AND (rt_i AND (rtv IS NULL OR rtv NOT BETWEEN -2147483648 AND 2147483647))
UNION ALL
SELECT 'name_basics' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'nconst' AS column_name, 'length' AS rule FROM q_name_v WHERE (true) AND (length(nconst) = 0 OR length(nconst) > 20)
UNION ALL
SELECT 'name_basics' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'primaryname' AS column_name, 'length' AS rule FROM q_name_v WHERE (true) AND length(pn) > 512
UNION ALL
SELECT 'name_basics' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'birthyear' AS column_name, 'range' AS rule FROM q_name_v WHERE (true) AND (b_i AND (bv IS NULL OR bv NOT BETWEEN -32768 AND 32767))
UNION ALL
SELECT 'name_basics' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'deathyear' AS column_name, 'range' AS rule FROM q_name_v WHERE (true) AND (d_i AND (dv IS NULL OR dv NOT BETWEEN -32768 AND 32767))
UNION ALL
SELECT 'basics_genres' AS table_name, line_no, CAST(item_no AS INTEGER) AS item_no, 'genre' AS column_name, 'length' AS rule FROM q_genres WHERE (tconst IN (SELECT tconst FROM titles)) AND length(genre) > 64
UNION ALL
SELECT 'name_professions' AS table_name, line_no, CAST(item_no AS INTEGER) AS item_no, 'profession' AS column_name, 'length' AS rule FROM q_prof WHERE (nconst IN (SELECT nconst FROM names)) AND length(profession) > 64
UNION ALL
SELECT 'akas' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'ordering' AS column_name, 'not_null' AS rule FROM q_akas_v WHERE (titleid IN (SELECT tconst FROM titles)) AND ov IS NULL AND NOT o_i
UNION ALL
SELECT 'akas' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'ordering' AS column_name, 'range' AS rule FROM q_akas_v WHERE (titleid IN (SELECT tconst FROM titles)) AND (o_i AND (ov IS NULL OR ov NOT BETWEEN -2147483648 AND 2147483647))
UNION ALL
SELECT 'akas' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'region' AS column_name, 'length' AS rule FROM q_akas_v WHERE (titleid IN (SELECT tconst FROM titles)) AND length(region) > 64
UNION ALL
SELECT 'episodes' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'parenttconst' AS column_name, 'not_null' AS rule FROM q_ep_v WHERE (tconst IN (SELECT tconst FROM titles) AND (parent IS NULL OR parent IN (SELECT tconst FROM titles))) AND parent IS NULL
UNION ALL
SELECT 'episodes' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'seasonnumber' AS column_name, 'range' AS rule FROM q_ep_v WHERE (tconst IN (SELECT tconst FROM titles) AND (parent IS NULL OR parent IN (SELECT tconst FROM titles))) AND (s_i AND (sv IS NULL OR sv NOT BETWEEN -2147483648 AND 2147483647))
UNION ALL
SELECT 'episodes' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'episodenumber' AS column_name, 'range' AS rule FROM q_ep_v WHERE (tconst IN (SELECT tconst FROM titles) AND (parent IS NULL OR parent IN (SELECT tconst FROM titles))) AND (e_i AND (ev IS NULL OR ev NOT BETWEEN -2147483648 AND 2147483647))
UNION ALL
SELECT 'principals' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'ordering' AS column_name, 'not_null' AS rule FROM q_pr_v WHERE (tconst IN (SELECT tconst FROM titles) AND nconst IN (SELECT nconst FROM names)) AND ov IS NULL AND NOT o_i
UNION ALL
SELECT 'principals' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'ordering' AS column_name, 'range' AS rule FROM q_pr_v WHERE (tconst IN (SELECT tconst FROM titles) AND nconst IN (SELECT nconst FROM names)) AND (o_i AND (ov IS NULL OR ov NOT BETWEEN -2147483648 AND 2147483647))
UNION ALL
SELECT 'principals' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'category' AS column_name, 'length' AS rule FROM q_pr_v WHERE (tconst IN (SELECT tconst FROM titles) AND nconst IN (SELECT nconst FROM names)) AND length(category) > 64
UNION ALL
SELECT 'principals' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'job' AS column_name, 'length' AS rule FROM q_pr_v WHERE (tconst IN (SELECT tconst FROM titles) AND nconst IN (SELECT nconst FROM names)) AND length(job) > 512
UNION ALL
SELECT 'ratings' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'averagerating' AS column_name, 'range' AS rule FROM q_rt_v WHERE (tconst IN (SELECT tconst FROM titles)) AND a_num AND (av IS NULL OR abs(av) >= 100)
UNION ALL
SELECT 'ratings' AS table_name, line_no, CAST(0 AS INTEGER) AS item_no, 'numvotes' AS column_name, 'range' AS rule FROM q_rt_v WHERE (tconst IN (SELECT tconst FROM titles)) AND (n_i AND (nv IS NULL OR nv NOT BETWEEN -2147483648 AND 2147483647))
