-- The person table loaded from the person feed after every accepted write
-- request is applied in (request, item) order: per key the last upsert, else
-- the stored row, else the first insert.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
r AS (SELECT request_id, route, upsert AS q, body, json_valid(body) AS ok FROM write_requests),
s AS (
  SELECT *,
    CASE WHEN ok THEN json_type(body) END AS root_t,
    CASE WHEN ok THEN json_type(body, '$.items') END AS items_t,
    CASE WHEN ok THEN json_type(body, '$.upsert') END AS up_t,
    CASE WHEN ok THEN json_extract(body, '$.items[*]') END AS items
  FROM r),
m AS (
  SELECT *,
    CASE WHEN q IS NULL THEN true
         WHEN lower(q) IN ('1', 'true', 't', 'yes', 'y', 'on') THEN true
         WHEN lower(q) IN ('0', 'false', 'f', 'no', 'n', 'off') THEN false END AS single_mode,
    CASE WHEN up_t IS NULL THEN true
         WHEN up_t = 'BOOLEAN' THEN json_extract_string(body, '$.upsert') = 'true' END AS batch_mode
  FROM s),
k AS (
  SELECT request_id, route,
    CASE WHEN route = '/name_basics' AND root_t = 'OBJECT' AND single_mode IS NOT NULL THEN [CAST(body AS JSON)]
         WHEN route = '/name_basics/batch' AND root_t = 'OBJECT' AND items_t = 'ARRAY' AND batch_mode IS NOT NULL
              AND coalesce(list_bool_and(list_transform(items, lambda x: json_type(x) = 'OBJECT')), true)
         THEN items END AS its,
    CASE WHEN route = '/name_basics' THEN single_mode ELSE batch_mode END AS mode
  FROM m),
e AS (
  SELECT request_id, route, mode, its, item_no, item
  FROM k, LATERAL (SELECT unnest(its) AS item, generate_subscripts(its, 1) AS item_no)
  WHERE its IS NOT NULL),
f AS (
  SELECT request_id, route, mode, its, item_no,
    json_type(item, '$.nconst') AS nt, json_extract_string(item, '$.nconst') AS nv,
    json_type(item, '$.primaryName') AS pt, json_extract_string(item, '$.primaryName') AS pv,
    json_type(item, '$.birthYear') AS bt, json_extract_string(item, '$.birthYear') AS bv,
    json_type(item, '$.deathYear') AS dt, json_extract_string(item, '$.deathYear') AS dv
  FROM e),
n AS (
  SELECT f.*,
    CASE WHEN bt IN ('BIGINT', 'UBIGINT') OR (bt = 'VARCHAR' AND regexp_matches(bv, '^[0-9]+$'))
         THEN TRY_CAST(bv AS DECIMAL(38, 0)) END AS b_num,
    CASE WHEN dt IN ('BIGINT', 'UBIGINT') OR (dt = 'VARCHAR' AND regexp_matches(dv, '^[0-9]+$'))
         THEN TRY_CAST(dv AS DECIMAL(38, 0)) END AS d_num
  FROM f),
v AS (
  SELECT n.*,
    coalesce(nt = 'VARCHAR' AND length(trim(nv, w)) BETWEEN 2 AND 20, false) AS n_ok,
    coalesce(pt = 'VARCHAR' AND length(trim(pv, w)) BETWEEN 1 AND 512, false) AS p_ok,
    coalesce(bt IS NULL OR bt = 'NULL' OR b_num BETWEEN 0 AND 9999, false) AS b_ok,
    coalesce(dt IS NULL OR dt = 'NULL' OR d_num BETWEEN 0 AND 9999, false) AS d_ok,
    CASE WHEN nt = 'VARCHAR' THEN trim(nv, w) END AS nconst,
    CASE WHEN pt = 'VARCHAR' THEN trim(pv, w) END AS primaryname
  FROM n, ws),
nt AS (
  SELECT line_no, nconst,
    CASE WHEN trim(primaryName, w) IN ('\N', '') THEN NULL ELSE trim(primaryName, w) END AS pn,
    CASE WHEN trim(birthYear, w) IN ('\N', '') THEN NULL ELSE trim(birthYear, w) END AS b,
    CASE WHEN trim(deathYear, w) IN ('\N', '') THEN NULL ELSE trim(deathYear, w) END AS d
  FROM name_feed, ws),
nti AS (
  SELECT line_no, nconst, pn,
    coalesce(regexp_matches(b, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS b_i,
    CASE WHEN regexp_matches(b, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$')
         THEN TRY_CAST(translate(replace(b, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS bv,
    coalesce(regexp_matches(d, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS d_i,
    CASE WHEN regexp_matches(d, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$')
         THEN TRY_CAST(translate(replace(d, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS dv
  FROM nt),
nok AS (
  SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY line_no) AS rn FROM nti
  WHERE length(nconst) BETWEEN 1 AND 20
    AND length(coalesce(pn, '\N')) <= 512
    AND NOT (b_i AND (bv IS NULL OR bv NOT BETWEEN -32768 AND 32767))
    AND NOT (d_i AND (dv IS NULL OR dv NOT BETWEEN -32768 AND 32767))),
people AS (
  SELECT nconst, coalesce(pn, '\N') AS primaryname, CAST(bv AS SMALLINT) AS birthyear, CAST(dv AS SMALLINT) AS deathyear
  FROM nok WHERE rn = 1),
verdict AS (SELECT request_id, bool_and(n_ok AND p_ok AND b_ok AND d_ok) AS all_ok FROM v GROUP BY request_id),
moves AS (
  SELECT v.nconst, v.primaryname,
    CAST(CASE WHEN b_num BETWEEN 0 AND 9999 THEN b_num END AS SMALLINT) AS birthyear,
    CAST(CASE WHEN d_num BETWEEN 0 AND 9999 THEN d_num END AS SMALLINT) AS deathyear,
    CASE WHEN mode THEN 2 ELSE 0 END AS cls,
    CASE WHEN mode THEN v.request_id ELSE -v.request_id END AS o1,
    CASE WHEN mode THEN item_no ELSE -item_no END AS o2
  FROM v JOIN verdict USING (request_id) WHERE verdict.all_ok
  UNION ALL
  SELECT nconst, primaryname, birthyear, deathyear, 1, 0, 0 FROM people),
ranked AS (SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY cls DESC, o1 DESC, o2 DESC) AS rn FROM moves)
SELECT nconst, primaryname, birthyear, deathyear FROM ranked WHERE rn = 1
