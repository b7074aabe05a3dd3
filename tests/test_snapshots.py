"""Change sets, rebuilding versions and comparing copies, on the sf0.01 snapshots."""

import os

from pyspark.sql import functions as F

from reelkeep.plans import snapshots as S


def _snaps(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "people_snapshots.parquet"))


def test_chain_rebuilds_every_version(spark, data_root):
    snaps = _snaps(spark, data_root)
    rows = S.snapshot_rows(snaps)
    first = snaps.agg(F.min("snapshot_no")).first()[0]
    rebuilt = S.restore_versions(rows.where(F.col("snapshot_no") == first), S.changeset(snaps, None),
                                 snaps.select("snapshot_no"))
    assert sorted(tuple(r) for r in rebuilt.collect()) == sorted(tuple(r) for r in rows.collect())


def test_changes_round_trip(spark):
    schema = "snapshot_no int, backup_type string, nconst string, primaryname string, birthyear smallint, deathyear smallint"
    snaps = spark.createDataFrame([
        (1, "full", "a", "A", None, None), (1, "full", "b", "B", 1, None), (1, "full", "b", "B", 1, None),
        (2, "incr", "a", "A2", None, None), (2, "incr", "b", "B", 1, None), (2, "incr", "c", "C", None, None),
        (3, "diff", "a", "A", None, None), (3, "diff", "c", "C", 2, None),
    ], schema)
    diff = sorted(tuple(r) for r in S.changeset(snaps, "diff").collect())
    assert diff == [(3, "b", "D", "B", 1, None), (3, "c", "I", "C", 2, None)]
    incr = sorted(tuple(r) for r in S.changeset(snaps, "incr").collect())
    assert incr == [(2, "a", "U", "A2", None, None), (2, "c", "I", "C", None, None)]


def test_reconcile_counts_copies(spark):
    cols = "nconst string, primaryname string, birthyear smallint, deathyear smallint"
    a = spark.createDataFrame([("a", "A", None, None), ("a", "A", None, None), ("b", "B", 1, 2)], cols)
    b = spark.createDataFrame([("a", "A", None, None), ("c", "C", None, None)], cols)
    got = sorted(tuple(r) for r in S.reconcile(a, b).collect())
    assert got == [("a_only", "a", "A", None, None, 1), ("a_only", "b", "B", 1, 2, 1), ("b_only", "c", "C", None, None, 1)]
    assert S.reconcile(a, a).count() == 0
