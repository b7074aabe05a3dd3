-- Each rating parsed as a plain decimal and rounded to one place (halves away
-- from zero); null when not a number or when it does not fit in decimal(3,1),
-- with a flag for numbers (and infinities) that do not fit.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
r AS (
  SELECT line_no, CASE WHEN trim(averageRating, w) IN ('\N', '') THEN NULL ELSE trim(averageRating, w) END AS a
  FROM rating_feed, ws),
v AS (
  SELECT line_no,
    CASE WHEN regexp_matches(a, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         THEN round(TRY_CAST(a AS DECIMAL(38, 30)), 1) END AS rv,
    coalesce(regexp_matches(a, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
             OR regexp_matches(lower(a), '^[+-]?(inf|infinity)$'), false) AS num
  FROM r)
SELECT line_no, CAST(CASE WHEN abs(rv) < 100 THEN rv END AS DECIMAL(3, 1)) AS rating,
  num AND (rv IS NULL OR abs(rv) >= 100) AS out_of_range
FROM v
