"""Places of text lines in large files that are read in splits.

Spark reads a large text file in splits, each by one task, and does not say
which line of the file a row is.  A first pass makes a summary with one row per
split; a second pass over the lines joins that summary, which is small, so the
lines themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A summary of up to this many splits is broadcast (about 10 MB); they cover
# some 12 TB of text at Spark's usual split size.  A larger one is joined as it is.
BROADCAST_SPLITS = 100_000

SPLIT = ["_file", "_block"]


def split_lines(spark: SparkSession, paths: str | Iterable[str], only_line_feeds: bool = False) -> DataFrame:
    """The lines (``value``) of text files with their file, the start of their
    split in it and ``_mono``, which rises by one from line to line of a split.

    With ``only_line_feeds`` a carriage return is an ordinary character."""
    reader = spark.read.format("text")
    if only_line_feeds:
        reader = reader.option("lineSep", "\n")
    return reader.load(paths if isinstance(paths, str) else list(paths)).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"))


def join_splits(lines: DataFrame, summary: DataFrame, in_order: bool = False) -> DataFrame:
    """Add the columns of ``summary`` (one row per split) to every line.  With
    ``in_order``, one task gets all lines of a split, in their order.

    Both passes must see the same splits.  They do unless the cluster changes its
    number of cores in between and the files are small; a line without its
    split's row then fails the job instead of getting lost."""
    spark = lines.sparkSession
    rows = summary.limit(BROADCAST_SPLITS + 1).collect()
    small = len(rows) <= BROADCAST_SPLITS
    if small:  # this join leaves the lines where they are
        summary = F.broadcast(spark.createDataFrame(rows, summary.schema))
    joined = lines.join(summary.withColumn("_known", F.lit(True)), SPLIT, "left")
    checked = F.when(F.col("_known"), F.col("value")).otherwise(
        F.raise_error(F.lit("the splits of the text files changed while they were read; read them again")))
    joined = joined.withColumn("value", checked).drop("_known")
    if in_order and not small:
        joined = joined.repartition(*SPLIT).sortWithinPartitions(*SPLIT, "_mono")
    return joined


def header_of(spark: SparkSession, files: list[str]) -> str | None:
    """The first line of the first file that has one."""
    if not files:
        raise ValueError("no input files")
    for file in files:
        first = spark.read.format("text").load(file).limit(1).collect()
        if first:
            return first[0]["value"]
    return None


def header_positions(header: list[str], columns: Iterable[str], required: Iterable[str]) -> dict[str, int]:
    """Place of each wanted column in the header; a missing required one is an error."""
    missing = sorted(set(required) - set(header))
    if missing:
        raise ValueError(f"required columns missing from the header: {', '.join(missing)}")
    return {c: header.index(c) for c in columns if c in header}
