-- Rating fields with the loader's defaults: a missing rating is 0.0, missing
-- votes 0; a rating that does not fit and votes beyond 32 bits stay null.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
r AS (
  SELECT line_no, tconst,
    CASE WHEN trim(averageRating, w) IN ('\N', '') THEN NULL ELSE trim(averageRating, w) END AS a,
    CASE WHEN trim(numVotes, w) IN ('\N', '') THEN NULL ELSE trim(numVotes, w) END AS n
  FROM rating_feed, ws),
v AS (
  SELECT line_no, tconst,
    CASE WHEN regexp_matches(a, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         THEN round(TRY_CAST(a AS DECIMAL(38, 30)), 1) END AS rv,
    coalesce(regexp_matches(a, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
             OR regexp_matches(lower(a), '^[+-]?(inf|infinity)$'), false) AS num,
    coalesce(regexp_matches(n, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$'), false) AS n_i,
    CASE WHEN regexp_matches(n, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$')
         THEN TRY_CAST(translate(replace(n, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS nv
  FROM r)
SELECT line_no, tconst,
  CAST(CASE WHEN NOT num THEN 0 WHEN abs(rv) < 100 THEN rv END AS DECIMAL(3, 1)) AS averagerating,
  CAST(CASE WHEN NOT n_i THEN 0 WHEN nv BETWEEN -2147483648 AND 2147483647 THEN nv END AS INTEGER) AS numvotes
FROM v
