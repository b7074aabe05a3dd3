"""Table versions of the person table: full copies, change sets between
versions, rebuilding versions from a chain of change sets, and comparing two
copies.

A change set lists, per key, ``op`` I (only in the newer version), D (only in
the base) or U (in both, some value differs, nulls equal to nulls) with the
newer values (the base's for D).  It is one full outer join on
(version, key), so every key is compared exactly once and no group is larger
than two rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkeep.functions.text import utc_format

VALUE_COLUMNS = ("primaryname", "birthyear", "deathyear")
ROW_COLUMNS = ("nconst",) + VALUE_COLUMNS
CHANGE_COLUMNS = ("snapshot_no", "nconst", "op") + VALUE_COLUMNS


def snapshot_label(at: Column) -> Column:
    """A full-copy label: the time as YYYYMMDD-HHMMSS followed by F."""
    return F.concat(utc_format(at, "yyyyMMdd-HHmmss"), F.lit("F"))


def snapshot_full(table: DataFrame, folder: str, at: str = "2026-12-31T00:00:00Z") -> DataFrame:
    """Write every row of ``table`` to the new ``folder``; one row with the
    copy's label and the number of rows written."""
    table.write.mode("errorifexists").parquet(folder)
    copy = table.sparkSession.read.parquet(folder)
    return copy.groupBy().count().select(
        snapshot_label(F.lit(at).try_cast("timestamp")).alias("label"), F.col("count").alias("rows"))


def versions(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot: snapshot_no and backup_type."""
    return snapshots.groupBy("snapshot_no").agg(F.first("backup_type").alias("backup_type"))


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Each version's rows once (exact copies removed)."""
    return snapshots.select("snapshot_no", *ROW_COLUMNS).dropDuplicates(["snapshot_no", "nconst"])


def change_pairs(snapshots: DataFrame, kind: str | None) -> DataFrame:
    """(snapshot_no, base_no) for each snapshot of type ``kind`` - its base is
    the latest earlier ``full`` for ``diff`` and the previous snapshot of any
    type otherwise (``kind`` None: every snapshot after the first)."""
    # One row per backup: a small table, so an unpartitioned window is fine.
    order = Window.orderBy("snapshot_no")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    v = versions(snapshots)
    if kind == "diff":
        base = F.last(F.when(F.col("backup_type") == "full", F.col("snapshot_no")), ignorenulls=True).over(earlier)
    else:
        base = F.lag("snapshot_no").over(order)
    pairs = v.select("snapshot_no", "backup_type", base.alias("base_no")).where(F.col("base_no").isNotNull())
    if kind is not None:
        pairs = pairs.where(F.col("backup_type") == kind)
    return pairs.select("snapshot_no", "base_no")


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def changes_between(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The change set of each (snapshot_no, base_no) pair in ``pairs``."""
    newer = rows.join(pairs, "snapshot_no")
    older = rows.withColumnRenamed("snapshot_no", "base_no").join(pairs, "base_no").select(
        "snapshot_no", "nconst", *[F.col(c).alias(f"_b_{c}") for c in VALUE_COLUMNS],
        F.lit(True).alias("_in_base"))
    newer = newer.select("snapshot_no", "nconst", *VALUE_COLUMNS, F.lit(True).alias("_in_new"))
    both = newer.join(older, ["snapshot_no", "nconst"], "full_outer")
    changed = F.lit(False)
    for c in VALUE_COLUMNS:
        changed = changed | _differs(c, f"_b_{c}")
    op = (F.when(F.col("_in_base").isNull(), F.lit("I"))
          .when(F.col("_in_new").isNull(), F.lit("D"))
          .when(changed, F.lit("U")))
    out = both.select("snapshot_no", "nconst", op.alias("op"),
                      *[F.when(F.col("_in_new").isNull(), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c)
                        for c in VALUE_COLUMNS])
    return out.where(F.col("op").isNotNull())


def changeset(snapshots: DataFrame, kind: str | None) -> DataFrame:
    """Change sets for every snapshot of ``kind`` ('diff' or 'incr'; None for
    every snapshot against the one before it)."""
    return changes_between(snapshot_rows(snapshots), change_pairs(snapshots, kind))


def restore_versions(base: DataFrame, changes: DataFrame, version_numbers: DataFrame) -> DataFrame:
    """Rebuild every version from a full ``base`` (snapshot_no, row columns) and
    the change sets of each later version against the previous one.

    Per key, each event (the base row or a change) holds from its version up to
    the key's next event, so every version's rows are found in one pass over
    the events - no version waits for the one before it.  ``version_numbers``
    lists all snapshot_no values in the chain."""
    idx = version_numbers.select("snapshot_no").distinct().withColumn(
        "_v", F.row_number().over(Window.orderBy("snapshot_no")) - 1)
    n = idx.count()
    events = (base.select("snapshot_no", *ROW_COLUMNS, F.lit("I").alias("op"))
              .unionByName(changes.select("snapshot_no", *ROW_COLUMNS, "op"))
              .join(idx, "snapshot_no"))
    per_key = Window.partitionBy("nconst").orderBy("_v")
    spans = events.select(
        "nconst", *VALUE_COLUMNS, "op", "_v",
        F.coalesce(F.lead("_v").over(per_key), F.lit(n)).alias("_until"))
    present = spans.where(F.col("op") != "D").select(
        "nconst", *VALUE_COLUMNS, F.explode(F.sequence(F.col("_v"), F.col("_until") - 1)).alias("_v"))
    return present.join(idx, "_v").select("snapshot_no", *ROW_COLUMNS)


def reconcile(copy_a: DataFrame, copy_b: DataFrame, columns: Sequence[str] = ROW_COLUMNS) -> DataFrame:
    """Rows whose number of copies differs between two tables (multisets,
    nulls equal): side ('a_only' when a has more), the values, and copies
    (the difference).  One aggregation with map-side combining."""
    cols = list(columns)
    signed = (copy_a.select(*cols, F.lit(1).alias("_w"))
              .unionByName(copy_b.select(*cols, F.lit(-1).alias("_w"))))
    diff = signed.groupBy(*cols).agg(F.sum("_w").alias("_d")).where(F.col("_d") != 0)
    return diff.select(F.when(F.col("_d") > 0, F.lit("a_only")).otherwise(F.lit("b_only")).alias("side"),
                       *cols, F.abs("_d").cast("bigint").alias("copies"))


def copy_counts(copy_a: DataFrame, copy_b: DataFrame) -> DataFrame:
    """Row counts of both copies in one row."""
    tagged = copy_a.select(F.lit("a").alias("_s")).unionByName(copy_b.select(F.lit("b").alias("_s")))
    return tagged.agg(F.count_if(F.col("_s") == "a").alias("rows_a"), F.count_if(F.col("_s") == "b").alias("rows_b"))


def newest_two(spark: SparkSession, snapshots: DataFrame) -> tuple[int | None, int | None]:
    """The second-highest and highest snapshot numbers (two scalars)."""
    top = [r[0] for r in snapshots.select("snapshot_no").distinct()
           .orderBy(F.col("snapshot_no").desc()).limit(2).collect()]
    if not top:
        return None, None
    return (top[1] if len(top) > 1 else None), top[0]
