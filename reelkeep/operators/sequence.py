"""Look-backs within ordered groups that stay balanced when one group is huge.

A window partitioned by the group key sends a whole group to one task, so a
group holding a large share of the rows becomes one long task.  Here the rows
are range-partitioned on (group, order) instead, which splits a large group
over many partitions.  Each partition is scanned locally, and what a
partition needs from the partitions before it - the last row, and the last
marked row, of each group - comes from a summary with one row per partition
and group.  The range-partitioned rows are written once to the shared
checkpoint folder, so every step sees the same partition of each row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkeep.session import scratch_root


def _ranged(df: DataFrame, group: str, order: list[str], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned on (group, order), with the partition in ``_part``.

    Both the local scan and the summary must see the same partition of every
    row, so the rows are checkpointed once (to the shared checkpoint folder)
    instead of being range-partitioned twice."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    scratch_root(spark)
    return (df.repartitionByRange(parts, group, *order).withColumn("_part", F.spark_partition_id())
            .checkpoint(eager=True))


def last_before(df: DataFrame, group: str, order: Sequence[str], value: str, marks: Mapping[str, Column],
                partitions: int | None = None) -> DataFrame:
    """Add a column per mark: ``value`` of the latest earlier row of the group, in
    ``order``, for which the mark's condition holds; null if there is none.

    ``order`` must be unique within a group, and ``value`` is never null."""
    order, names = list(order), list(marks)
    ranged = _ranged(df.select("*", *[F.coalesce(cond, F.lit(False)).alias(f"_is{name}") for name, cond in marks.items()]),
                     group, order, partitions)
    # Within one partition and group: bounded by the partition's size.
    before = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.select("*", *[
        F.last(F.when(F.col(f"_is{name}"), F.col(value)), ignorenulls=True).over(before).alias(f"_here{name}")
        for name in names])
    # One row per partition and group: what later partitions need.
    position = F.struct(*order)
    summary = ranged.groupBy("_part", group).agg(*[
        F.max_by(F.col(value), F.when(F.col(f"_is{name}"), position)).alias(name) for name in names])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("_part", F.col(group).alias("_group"), *[
        F.last(name, ignorenulls=True).over(earlier).alias(f"_carried{name}") for name in names])
    out = scanned.join(carried, (scanned["_part"] == carried["_part"]) & scanned[group].eqNullSafe(F.col("_group")))
    return out.select(*[scanned[c] for c in df.columns],
                      *[F.coalesce(f"_here{name}", f"_carried{name}").alias(name) for name in names])


def look_back(df: DataFrame, group: str, order: Sequence[str], value: str, marked: Column,
              partitions: int | None = None) -> DataFrame:
    """Add ``_previous`` (``value`` of the row just before, within the group in
    ``order``) and ``_last_marked`` (``value`` of the latest earlier row of the
    group for which ``marked`` holds)."""
    return last_before(df, group, order, value, {"_previous": F.lit(True), "_last_marked": marked}, partitions)


def numbered(df: DataFrame, group: str, order: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Add ``_number``, the row's place in its group from 1, and ``_next``, the
    ``value`` of the row after it (null for the last)."""
    order = list(order)
    ranged = _ranged(df, group, order, partitions)
    local = Window.partitionBy("_part", group).orderBy(*order)
    scanned = ranged.select("*", F.row_number().over(local).alias("_place"), F.lead(value).over(local).alias("_next_here"))
    summary = ranged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min_by(F.col(value), F.struct(*order)).alias("_first"))
    parts = Window.partitionBy(group).orderBy("_part")
    carried = summary.select(
        "_part", F.col(group).alias("_group"), F.lead("_first").over(parts).alias("_next_part"),
        F.coalesce(F.sum("_n").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    out = scanned.join(carried, (scanned["_part"] == carried["_part"]) & scanned[group].eqNullSafe(F.col("_group")))
    return out.select(*[scanned[c] for c in df.columns], (F.col("_before") + F.col("_place")).alias("_number"),
                      F.coalesce("_next_here", "_next_part").alias("_next"))
