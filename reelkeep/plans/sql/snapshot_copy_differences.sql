-- Rows whose number of copies differs between the second-newest (a) and the
-- newest (b) snapshot of the person table.
WITH top2 AS (SELECT DISTINCT snapshot_no FROM people_snapshots ORDER BY snapshot_no DESC LIMIT 2),
ab AS (SELECT min(snapshot_no) AS a, max(snapshot_no) AS b FROM top2),
signed AS (
  SELECT nconst, primaryname, birthyear, deathyear,
         CASE WHEN snapshot_no = (SELECT a FROM ab) THEN 1 ELSE -1 END AS w
  FROM people_snapshots WHERE snapshot_no IN (SELECT snapshot_no FROM top2)),
d AS (SELECT nconst, primaryname, birthyear, deathyear, sum(w) AS n FROM signed
      GROUP BY ALL HAVING sum(w) <> 0)
SELECT CASE WHEN n > 0 THEN 'a_only' ELSE 'b_only' END AS side, nconst, primaryname, birthyear, deathyear,
       CAST(abs(n) AS BIGINT) AS copies
FROM d
