"""Ready-to-run table-version jobs over a data folder holding ``people_snapshots``
(and ``name_feed`` for the full copy)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.plans import snapshots as S
from reelkeep.plans.catalog_jobs import load_name_basics
from reelkeep.session import new_folder, table_path


def _snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "people_snapshots"))


def snapshot_full(spark: SparkSession, sf_dir: str, at: str = "2026-12-31T00:00:00Z") -> DataFrame:
    """Export the loaded person table to a new folder; its label and row count."""
    return S.snapshot_full(load_name_basics(spark, sf_dir), new_folder(spark, "snapshot"), at)


def _changes(spark: SparkSession, sf_dir: str, kind: str) -> DataFrame:
    out = new_folder(spark, f"changes-{kind}")
    # One writer per backup, or a few where it is large, instead of a file from every task.
    changes = S.changeset(_snapshots(spark, sf_dir), kind).hint("rebalance", "snapshot_no")
    changes.write.partitionBy("snapshot_no").parquet(out)
    return spark.read.parquet(out).select(*S.CHANGE_COLUMNS)


def changeset_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per differential backup, the rows changed since the last full one; one
    change set written per backup."""
    return _changes(spark, sf_dir, "diff")


def changeset_incr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per incremental backup, the rows changed since the previous backup."""
    return _changes(spark, sf_dir, "incr")


def reconcile_copies(spark: SparkSession, sf_dir: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Compare two snapshots as copies (default: the two newest); the copies'
    row counts are written beside the differences."""
    snaps = _snapshots(spark, sf_dir)
    if a is None or b is None:
        second, first = S.newest_two(spark, snaps)
        a = second if a is None else a
        b = first if b is None else b
    copy_a = snaps.where(F.col("snapshot_no") == F.lit(a))
    copy_b = snaps.where(F.col("snapshot_no") == F.lit(b))
    out = new_folder(spark, "reconcile")
    S.copy_counts(copy_a, copy_b).write.parquet(f"{out}/counts")
    return S.reconcile(copy_a, copy_b)
