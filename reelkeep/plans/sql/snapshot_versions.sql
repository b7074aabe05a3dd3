-- Every version of the person table as stored in the snapshots (copies once).
SELECT DISTINCT snapshot_no, nconst, primaryname, birthyear, deathyear FROM people_snapshots
