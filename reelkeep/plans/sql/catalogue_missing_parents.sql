-- Per child table and reference, each referenced parent id that is not stored,
-- with the number of candidate rows pointing to it (pairs written id/ordering).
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
  FROM q_rt),
q_known AS (
  SELECT line_no, nconst, item_no, tconst
  FROM (SELECT line_no, nconst, CASE WHEN CASE WHEN trim(knownForTitles, w) IN ('\N', '') THEN NULL ELSE trim(knownForTitles, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(knownForTitles, w) IN ('\N', '') THEN NULL ELSE trim(knownForTitles, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM name_feed, ws),
    LATERAL (SELECT unnest(its) AS tconst, generate_subscripts(its, 1) AS item_no)),
q_dir AS (
  SELECT line_no, tconst, item_no, nconst
  FROM (SELECT line_no, tconst, CASE WHEN CASE WHEN trim(directors, w) IN ('\N', '') THEN NULL ELSE trim(directors, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(directors, w) IN ('\N', '') THEN NULL ELSE trim(directors, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM crew_feed, ws),
    LATERAL (SELECT unnest(its) AS nconst, generate_subscripts(its, 1) AS item_no)),
q_wri AS (
  SELECT line_no, tconst, item_no, nconst
  FROM (SELECT line_no, tconst, CASE WHEN CASE WHEN trim(writers, w) IN ('\N', '') THEN NULL ELSE trim(writers, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(writers, w) IN ('\N', '') THEN NULL ELSE trim(writers, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM crew_feed, ws),
    LATERAL (SELECT unnest(its) AS nconst, generate_subscripts(its, 1) AS item_no)),
q_types AS (
  SELECT line_no, titleid, ov, item_no, type
  FROM (SELECT line_no, titleId AS titleid, CASE WHEN regexp_matches(CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS ov, CASE WHEN CASE WHEN trim(types, w) IN ('\N', '') THEN NULL ELSE trim(types, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(types, w) IN ('\N', '') THEN NULL ELSE trim(types, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM aka_feed, ws),
    LATERAL (SELECT unnest(its) AS type, generate_subscripts(its, 1) AS item_no)),
q_attrs AS (
  SELECT line_no, titleid, ov, item_no, attribute
  FROM (SELECT line_no, titleId AS titleid, CASE WHEN regexp_matches(CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$') THEN TRY_CAST(translate(replace(CASE WHEN trim(ordering, w) IN ('\N', '') THEN NULL ELSE trim(ordering, w) END, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS ov, CASE WHEN CASE WHEN trim(attributes, w) IN ('\N', '') THEN NULL ELSE trim(attributes, w) END IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(list_transform(string_split(CASE WHEN trim(attributes, w) IN ('\N', '') THEN NULL ELSE trim(attributes, w) END, ','), lambda p: trim(p, w)), lambda p: p <> '') END AS its FROM aka_feed, ws),
    LATERAL (SELECT unnest(its) AS attribute, generate_subscripts(its, 1) AS item_no)),
o_title_basics AS (
  SELECT *, true AS fk_ok, (coalesce((length(tconst) = 0 OR length(tconst) > 20), false) OR coalesce(length(tt) > 64, false) OR coalesce((sy_i AND (syv IS NULL OR syv NOT BETWEEN -32768 AND 32767)), false) OR coalesce((ey_i AND (eyv IS NULL OR eyv NOT BETWEEN -32768 AND 32767)), false) OR coalesce((rt_i AND (rtv IS NULL OR rtv NOT BETWEEN -2147483648 AND 2147483647)), false)) AS bad FROM q_title_v),
o_name_basics AS (
  SELECT *, true AS fk_ok, (coalesce((length(nconst) = 0 OR length(nconst) > 20), false) OR coalesce(length(pn) > 512, false) OR coalesce((b_i AND (bv IS NULL OR bv NOT BETWEEN -32768 AND 32767)), false) OR coalesce((d_i AND (dv IS NULL OR dv NOT BETWEEN -32768 AND 32767)), false)) AS bad FROM q_name_v),
o_basics_genres AS (
  SELECT *, coalesce(tconst IN (SELECT tconst FROM titles), false) AS fk_ok, (coalesce(length(genre) > 64, false)) AS bad FROM q_genres),
o_name_professions AS (
  SELECT *, coalesce(nconst IN (SELECT nconst FROM names), false) AS fk_ok, (coalesce(length(profession) > 64, false)) AS bad FROM q_prof),
o_name_known_for AS (
  SELECT *, coalesce(nconst IN (SELECT nconst FROM names), false) AND coalesce(tconst IN (SELECT tconst FROM titles), false) AS fk_ok, false AS bad FROM q_known),
o_akas AS (
  SELECT *, coalesce(titleid IN (SELECT tconst FROM titles), false) AS fk_ok, (coalesce(ov IS NULL AND NOT o_i, false) OR coalesce((o_i AND (ov IS NULL OR ov NOT BETWEEN -2147483648 AND 2147483647)), false) OR coalesce(length(region) > 64, false)) AS bad FROM q_akas_v),
o_crew_directors AS (
  SELECT *, coalesce(tconst IN (SELECT tconst FROM titles), false) AND coalesce(nconst IN (SELECT nconst FROM names), false) AS fk_ok, false AS bad FROM q_dir),
o_crew_writers AS (
  SELECT *, coalesce(tconst IN (SELECT tconst FROM titles), false) AND coalesce(nconst IN (SELECT nconst FROM names), false) AS fk_ok, false AS bad FROM q_wri),
o_episodes AS (
  SELECT *, coalesce(tconst IN (SELECT tconst FROM titles), false) AND coalesce((parent IS NULL OR parent IN (SELECT tconst FROM titles)), false) AS fk_ok, (coalesce(parent IS NULL, false) OR coalesce((s_i AND (sv IS NULL OR sv NOT BETWEEN -2147483648 AND 2147483647)), false) OR coalesce((e_i AND (ev IS NULL OR ev NOT BETWEEN -2147483648 AND 2147483647)), false)) AS bad FROM q_ep_v),
o_principals AS (
  SELECT *, coalesce(tconst IN (SELECT tconst FROM titles), false) AND coalesce(nconst IN (SELECT nconst FROM names), false) AS fk_ok, (coalesce(ov IS NULL AND NOT o_i, false) OR coalesce((o_i AND (ov IS NULL OR ov NOT BETWEEN -2147483648 AND 2147483647)), false) OR coalesce(length(category) > 64, false) OR coalesce(length(job) > 512, false)) AS bad FROM q_pr_v),
o_ratings AS (
  SELECT *, coalesce(tconst IN (SELECT tconst FROM titles), false) AS fk_ok, (coalesce(a_num AND (av IS NULL OR abs(av) >= 100), false) OR coalesce((n_i AND (nv IS NULL OR nv NOT BETWEEN -2147483648 AND 2147483647)), false)) AS bad FROM q_rt_v),
o_aka_types AS (
  SELECT *, coalesce((titleid, ov) IN (SELECT (titleid, CAST(ordering AS BIGINT)) FROM akas), false) AS fk_ok, false AS bad FROM q_types),
o_aka_attributes AS (
  SELECT *, coalesce((titleid, ov) IN (SELECT (titleid, CAST(ordering AS BIGINT)) FROM akas), false) AS fk_ok, false AS bad FROM q_attrs)
SELECT 'basics_genres' AS table_name, 'tconst' AS column_name, coalesce(tconst, '') AS missing_key,
  count(*) AS rows FROM o_basics_genres WHERE NOT coalesce(tconst IN (SELECT tconst FROM titles), false) GROUP BY 3
UNION ALL
SELECT 'name_professions' AS table_name, 'nconst' AS column_name, coalesce(nconst, '') AS missing_key,
  count(*) AS rows FROM o_name_professions WHERE NOT coalesce(nconst IN (SELECT nconst FROM names), false) GROUP BY 3
UNION ALL
SELECT 'name_known_for' AS table_name, 'nconst' AS column_name, coalesce(nconst, '') AS missing_key,
  count(*) AS rows FROM o_name_known_for WHERE NOT coalesce(nconst IN (SELECT nconst FROM names), false) GROUP BY 3
UNION ALL
SELECT 'name_known_for' AS table_name, 'tconst' AS column_name, coalesce(tconst, '') AS missing_key,
  count(*) AS rows FROM o_name_known_for WHERE NOT coalesce(tconst IN (SELECT tconst FROM titles), false) GROUP BY 3
UNION ALL
SELECT 'akas' AS table_name, 'titleid' AS column_name, coalesce(titleid, '') AS missing_key,
  count(*) AS rows FROM o_akas WHERE NOT coalesce(titleid IN (SELECT tconst FROM titles), false) GROUP BY 3
UNION ALL
SELECT 'crew_directors' AS table_name, 'tconst' AS column_name, coalesce(tconst, '') AS missing_key,
  count(*) AS rows FROM o_crew_directors WHERE NOT coalesce(tconst IN (SELECT tconst FROM titles), false) GROUP BY 3
UNION ALL
SELECT 'crew_directors' AS table_name, 'nconst' AS column_name, coalesce(nconst, '') AS missing_key,
  count(*) AS rows FROM o_crew_directors WHERE NOT coalesce(nconst IN (SELECT nconst FROM names), false) GROUP BY 3
UNION ALL
SELECT 'crew_writers' AS table_name, 'tconst' AS column_name, coalesce(tconst, '') AS missing_key,
  count(*) AS rows FROM o_crew_writers WHERE NOT coalesce(tconst IN (SELECT tconst FROM titles), false) GROUP BY 3
UNION ALL
SELECT 'crew_writers' AS table_name, 'nconst' AS column_name, coalesce(nconst, '') AS missing_key,
  count(*) AS rows FROM o_crew_writers WHERE NOT coalesce(nconst IN (SELECT nconst FROM names), false) GROUP BY 3
UNION ALL
SELECT 'episodes' AS table_name, 'tconst' AS column_name, coalesce(tconst, '') AS missing_key,
  count(*) AS rows FROM o_episodes WHERE NOT coalesce(tconst IN (SELECT tconst FROM titles), false) GROUP BY 3
UNION ALL
SELECT 'episodes' AS table_name, 'parenttconst' AS column_name, coalesce(parent, '') AS missing_key,
  count(*) AS rows FROM o_episodes WHERE NOT coalesce((parent IS NULL OR parent IN (SELECT tconst FROM titles)), false) GROUP BY 3
UNION ALL
SELECT 'principals' AS table_name, 'tconst' AS column_name, coalesce(tconst, '') AS missing_key,
  count(*) AS rows FROM o_principals WHERE NOT coalesce(tconst IN (SELECT tconst FROM titles), false) GROUP BY 3
UNION ALL
SELECT 'principals' AS table_name, 'nconst' AS column_name, coalesce(nconst, '') AS missing_key,
  count(*) AS rows FROM o_principals WHERE NOT coalesce(nconst IN (SELECT nconst FROM names), false) GROUP BY 3
UNION ALL
SELECT 'ratings' AS table_name, 'tconst' AS column_name, coalesce(tconst, '') AS missing_key,
  count(*) AS rows FROM o_ratings WHERE NOT coalesce(tconst IN (SELECT tconst FROM titles), false) GROUP BY 3
UNION ALL
SELECT 'aka_types' AS table_name, 'titleid/ordering' AS column_name, coalesce(titleid || '/' || coalesce(CAST(ov AS VARCHAR), ''), '') AS missing_key,
  count(*) AS rows FROM o_aka_types WHERE NOT coalesce((titleid, ov) IN (SELECT (titleid, CAST(ordering AS BIGINT)) FROM akas), false) GROUP BY 3
UNION ALL
SELECT 'aka_attributes' AS table_name, 'titleid/ordering' AS column_name, coalesce(titleid || '/' || coalesce(CAST(ov AS VARCHAR), ''), '') AS missing_key,
  count(*) AS rows FROM o_aka_attributes WHERE NOT coalesce((titleid, ov) IN (SELECT (titleid, CAST(ordering AS BIGINT)) FROM akas), false) GROUP BY 3
