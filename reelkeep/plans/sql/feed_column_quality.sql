-- Per raw feed column: rows, missing fields (null), null markers (the marker,
-- empty or white space only) and padded values (edge white space around text).
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
cells AS (
  SELECT 'title_feed' AS feed, column_name, v FROM (SELECT * EXCLUDE (line_no) FROM title_feed)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres))
  UNION ALL
  SELECT 'name_feed' AS feed, column_name, v FROM (SELECT * EXCLUDE (line_no) FROM name_feed)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles))
  UNION ALL
  SELECT 'aka_feed' AS feed, column_name, v FROM (SELECT * EXCLUDE (line_no) FROM aka_feed)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (titleId, ordering, title, region, language, types, attributes, isOriginalTitle))
  UNION ALL
  SELECT 'crew_feed' AS feed, column_name, v FROM (SELECT * EXCLUDE (line_no) FROM crew_feed)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (tconst, directors, writers))
  UNION ALL
  SELECT 'episode_feed' AS feed, column_name, v FROM (SELECT * EXCLUDE (line_no) FROM episode_feed)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (tconst, parentTconst, seasonNumber, episodeNumber))
  UNION ALL
  SELECT 'principal_feed' AS feed, column_name, v FROM (SELECT * EXCLUDE (line_no) FROM principal_feed)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (tconst, ordering, nconst, category, job, characters))
  UNION ALL
  SELECT 'rating_feed' AS feed, column_name, v FROM (SELECT * EXCLUDE (line_no) FROM rating_feed)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (tconst, averageRating, numVotes))
)
SELECT feed, column_name, count(*) AS rows,
  count(*) FILTER (WHERE v IS NULL) AS missing,
  count(*) FILTER (WHERE v IS NOT NULL AND trim(v, w) IN ('\N', '')) AS null_marker,
  count(*) FILTER (WHERE v IS NOT NULL AND trim(v, w) NOT IN ('\N', '') AND trim(v, w) <> v) AS padded
FROM cells, ws GROUP BY feed, column_name
