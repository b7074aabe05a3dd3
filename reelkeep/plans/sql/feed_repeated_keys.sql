-- Raw feed keys found on two or more lines: how many lines, how many
-- different contents (all fields but line_no, nulls equal), and the first line.
WITH versions AS (
  SELECT 'title_feed' AS feed, tconst AS key, count(*) AS n, min(line_no) AS first_line FROM title_feed
  GROUP BY tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres
  UNION ALL
  SELECT 'name_feed', nconst, count(*), min(line_no) FROM name_feed
  GROUP BY nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles
  UNION ALL
  SELECT 'aka_feed', titleId || '/' || coalesce(ordering, ''), count(*), min(line_no) FROM aka_feed
  GROUP BY titleId, ordering, title, region, language, types, attributes, isOriginalTitle
  UNION ALL
  SELECT 'crew_feed', tconst, count(*), min(line_no) FROM crew_feed GROUP BY tconst, directors, writers
  UNION ALL
  SELECT 'episode_feed', tconst, count(*), min(line_no) FROM episode_feed
  GROUP BY tconst, parentTconst, seasonNumber, episodeNumber
  UNION ALL
  SELECT 'principal_feed', tconst || '/' || coalesce(ordering, ''), count(*), min(line_no) FROM principal_feed
  GROUP BY tconst, ordering, nconst, category, job, characters
  UNION ALL
  SELECT 'rating_feed', tconst, count(*), min(line_no) FROM rating_feed GROUP BY tconst, averageRating, numVotes)
SELECT feed, key, CAST(sum(n) AS BIGINT) AS lines, count(*) AS versions, min(first_line) AS first_line
FROM versions GROUP BY feed, key HAVING sum(n) > 1
