-- Start year, end year and runtime of each title parsed as integers: an
-- optional sign, ASCII or full-width digits, single underscores between
-- digits; anything else, or a value beyond 64 bits, is null.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
c AS (
  SELECT line_no,
    CASE WHEN trim(startYear, w) IN ('\N', '') THEN NULL ELSE trim(startYear, w) END AS s,
    CASE WHEN trim(endYear, w) IN ('\N', '') THEN NULL ELSE trim(endYear, w) END AS e,
    CASE WHEN trim(runtimeMinutes, w) IN ('\N', '') THEN NULL ELSE trim(runtimeMinutes, w) END AS r
  FROM title_feed, ws)
SELECT line_no,
  CASE WHEN regexp_matches(s, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$')
       THEN TRY_CAST(translate(replace(s, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS start_year,
  CASE WHEN regexp_matches(e, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$')
       THEN TRY_CAST(translate(replace(e, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS end_year,
  CASE WHEN regexp_matches(r, '^[+-]?[0-9０-９]+(_[0-9０-９]+)*$')
       THEN TRY_CAST(translate(replace(r, '_', ''), '０１２３４５６７８９', '0123456789') AS BIGINT) END AS runtime_minutes
FROM c
