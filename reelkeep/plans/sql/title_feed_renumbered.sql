-- The title feed as read back from its text files: line numbers 1..n in feed
-- order, and spaces for tabs and line breaks.  In the files the columns stand in
-- another order; a null with a value after it there is written as an empty field.
WITH plain AS (
  SELECT *
  FROM (SELECT line_no, translate(titleType, chr(9) || chr(10) || chr(13), '   ') AS titleType, tconst,
          translate(originalTitle, chr(9) || chr(10) || chr(13), '   ') AS originalTitle,
          translate(primaryTitle, chr(9) || chr(10) || chr(13), '   ') AS primaryTitle, startYear, isAdult,
          runtimeMinutes, endYear, genres
        FROM title_feed))
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS line_no, tconst,
  coalesce(titleType, '') AS titleType,
  CASE WHEN coalesce(primaryTitle, startYear, isAdult, runtimeMinutes, endYear, genres) IS NULL THEN primaryTitle
       ELSE coalesce(primaryTitle, '') END AS primaryTitle,
  CASE WHEN coalesce(originalTitle, primaryTitle, startYear, isAdult, runtimeMinutes, endYear, genres) IS NULL
       THEN originalTitle ELSE coalesce(originalTitle, '') END AS originalTitle,
  CASE WHEN coalesce(isAdult, runtimeMinutes, endYear, genres) IS NULL THEN isAdult ELSE coalesce(isAdult, '') END AS isAdult,
  CASE WHEN coalesce(startYear, isAdult, runtimeMinutes, endYear, genres) IS NULL THEN startYear
       ELSE coalesce(startYear, '') END AS startYear,
  CASE WHEN coalesce(endYear, genres) IS NULL THEN endYear ELSE coalesce(endYear, '') END AS endYear,
  CASE WHEN coalesce(runtimeMinutes, endYear, genres) IS NULL THEN runtimeMinutes
       ELSE coalesce(runtimeMinutes, '') END AS runtimeMinutes,
  genres
FROM plain
