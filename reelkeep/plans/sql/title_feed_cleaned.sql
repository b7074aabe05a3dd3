-- Every text field of the title feed with edge white space removed and the
-- null marker or empty text turned into null.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w)
SELECT line_no,
  CASE WHEN trim(tconst, w) IN ('\N', '') THEN NULL ELSE trim(tconst, w) END AS tconst,
  CASE WHEN trim(titleType, w) IN ('\N', '') THEN NULL ELSE trim(titleType, w) END AS titleType,
  CASE WHEN trim(primaryTitle, w) IN ('\N', '') THEN NULL ELSE trim(primaryTitle, w) END AS primaryTitle,
  CASE WHEN trim(originalTitle, w) IN ('\N', '') THEN NULL ELSE trim(originalTitle, w) END AS originalTitle,
  CASE WHEN trim(isAdult, w) IN ('\N', '') THEN NULL ELSE trim(isAdult, w) END AS isAdult,
  CASE WHEN trim(startYear, w) IN ('\N', '') THEN NULL ELSE trim(startYear, w) END AS startYear,
  CASE WHEN trim(endYear, w) IN ('\N', '') THEN NULL ELSE trim(endYear, w) END AS endYear,
  CASE WHEN trim(runtimeMinutes, w) IN ('\N', '') THEN NULL ELSE trim(runtimeMinutes, w) END AS runtimeMinutes,
  CASE WHEN trim(genres, w) IN ('\N', '') THEN NULL ELSE trim(genres, w) END AS genres
FROM title_feed, ws
