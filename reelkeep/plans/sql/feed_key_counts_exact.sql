-- The exact number of distinct raw keys per feed (two-part keys as text joined
-- by '/', a null part empty), against which the estimates are checked.
SELECT 'title_feed' AS feed, count(DISTINCT tconst) AS keys FROM title_feed
UNION ALL SELECT 'name_feed', count(DISTINCT nconst) FROM name_feed
UNION ALL SELECT 'aka_feed', count(DISTINCT titleId || '/' || coalesce(ordering, '')) FROM aka_feed
UNION ALL SELECT 'crew_feed', count(DISTINCT tconst) FROM crew_feed
UNION ALL SELECT 'episode_feed', count(DISTINCT tconst) FROM episode_feed
UNION ALL SELECT 'principal_feed', count(DISTINCT tconst || '/' || coalesce(ordering, '')) FROM principal_feed
UNION ALL SELECT 'rating_feed', count(DISTINCT tconst) FROM rating_feed
