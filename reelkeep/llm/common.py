"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkeep.session import new_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it
    back, so that several later steps share one computation and a lost executor
    costs a re-read, not a re-run.  Spark deletes the shuffle files of finished
    jobs when the JVM collects its garbage, which is asked for here: on large
    inputs they would otherwise pile up over the steps of an operator."""
    return Steps(df.sparkSession).store(df, name)


class Steps:
    """The tables that one run of an operator stores between its steps.  Those
    that no later step reads can be removed before the run ends, so that the disk
    holds a few steps at a time and not all of them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def store(self, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
        path = self.paths[name] = new_folder(self.spark, name)
        df.write.parquet(path, compression=compression)
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables that this object stored."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_groups(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Arrow batches cut into parts whose texts (binary column ``text``) have about
    ``size`` bytes, so that a task never holds a whole batch as Python objects.
    A null text is empty."""
    for batch in batches:
        texts, first, held = [], 0, 0
        for row, text in enumerate(batch.column("text")):
            texts.append(text.as_py() or b"")
            held += len(texts[-1])
            if held >= size or row == len(batch) - 1:
                yield batch.slice(first, len(texts)), texts
                texts, first, held = [], row + 1, 0


def text_bytes(column: str | Column) -> Column:
    """UTF-8 bytes of a text column; null counts as empty."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col, F.lit("")).cast("binary")


def global_ranks(df: DataFrame, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``rank``: the place (from 0) of every row in the total ``order``.

    No task sees more than one range of the order: the rows are range-partitioned
    and stored, ranked within each range, and shifted by the sizes of the ranges
    before it (one row per range)."""
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()), name)
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count("*").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranged.withColumn("_place", within).join(F.broadcast(starts), "_range")
            .withColumn("rank", F.col("_start") + F.col("_place") - 1)
            .drop("_range", "_place", "_start"))
