-- Per differential snapshot, the person rows inserted (I), updated (U) or
-- deleted (D) since the latest earlier full snapshot; newer values, or the base's
-- for deletions.
WITH v AS (SELECT DISTINCT snapshot_no, backup_type FROM people_snapshots),
p AS (SELECT snapshot_no, backup_type, (SELECT max(f.snapshot_no) FROM v AS f WHERE f.backup_type = 'full' AND f.snapshot_no < v.snapshot_no) AS base_no FROM v),
pairs AS (SELECT snapshot_no, base_no FROM p WHERE backup_type = 'diff' AND base_no IS NOT NULL),
r AS (SELECT DISTINCT snapshot_no, nconst, primaryname, birthyear, deathyear FROM people_snapshots),
n AS (SELECT r.* FROM r JOIN pairs USING (snapshot_no)),
o AS (SELECT pairs.snapshot_no, r.nconst, r.primaryname, r.birthyear, r.deathyear
      FROM r JOIN pairs ON r.snapshot_no = pairs.base_no)
SELECT coalesce(n.snapshot_no, o.snapshot_no) AS snapshot_no, coalesce(n.nconst, o.nconst) AS nconst,
  CASE WHEN o.nconst IS NULL THEN 'I' WHEN n.nconst IS NULL THEN 'D' ELSE 'U' END AS op,
  CASE WHEN n.nconst IS NULL THEN o.primaryname ELSE n.primaryname END AS primaryname,
  CASE WHEN n.nconst IS NULL THEN o.birthyear ELSE n.birthyear END AS birthyear,
  CASE WHEN n.nconst IS NULL THEN o.deathyear ELSE n.deathyear END AS deathyear
FROM n FULL OUTER JOIN o ON n.snapshot_no = o.snapshot_no AND n.nconst = o.nconst
WHERE o.nconst IS NULL OR n.nconst IS NULL OR n.primaryname IS DISTINCT FROM o.primaryname
   OR n.birthyear IS DISTINCT FROM o.birthyear OR n.deathyear IS DISTINCT FROM o.deathyear
