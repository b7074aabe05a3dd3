"""Feed profiles for sizing and planning loads: repeated keys, field quality,
distinct-key estimates and hot keys.  All are aggregations with map-side
combining, so a key that holds a large share of a feed is reduced inside each
task before anything is shuffled."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.text import clean
from reelkeep.specs import FEED_COLUMNS, FEED_KEYS


def feed_key_text(feed: str) -> Column:
    """A feed's raw key as text; two-part keys joined by '/', a null part empty."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in FEED_KEYS[feed]]
    return parts[0] if len(parts) == 1 else F.concat_ws("/", *parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Feed keys on two or more lines: lines, distinct contents, first line.

    Two aggregation steps: first per (key, content), then per key, so a key
    with many lines is combined in every task before the shuffle."""
    parts = []
    for feed, cols in FEED_COLUMNS.items():
        # The report is keyed by the key text, so raw keys that print alike
        # (a null and an empty ordering) are one key with two versions.
        content = F.struct(*[F.col(c) for c in cols])
        per_version = feeds[feed].groupBy(feed_key_text(feed).alias("key"), content.alias("_content")).agg(
            F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first"))
        per_key = per_version.groupBy("key").agg(
            F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("versions"), F.min("_first").alias("first_line"))
        parts.append(per_key.where(F.col("lines") > 1).select(
            F.lit(feed).alias("feed"), "key",
            F.col("lines").cast("bigint"), F.col("versions").cast("bigint"), F.col("first_line").cast("bigint")))
    return _union(parts)


def quality_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed column: rows, missing fields, null markers and padded values.
    One pass and one global aggregate per feed."""
    parts = []
    for feed, cols in FEED_COLUMNS.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in cols:
            cleaned = clean(c)
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__missing"),
                     F.count_if(F.col(c).isNotNull() & cleaned.isNull()).alias(f"{c}__null_marker"),
                     F.count_if(cleaned.isNotNull() & (cleaned != F.col(c))).alias(f"{c}__padded")]
        wide = feeds[feed].agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}__missing`, `{c}__null_marker`, `{c}__padded`" for c in cols)
        parts.append(wide.selectExpr(
            f"'{feed}' AS feed", "rows",
            f"stack({len(cols)}, {stack}) AS (column_name, missing, null_marker, padded)")
            .select("feed", "column_name", "rows", "missing", "null_marker", "padded"))
    return _union(parts)


def approx_key_counts(feeds: Mapping[str, DataFrame], rsd: float = 0.005) -> DataFrame:
    """Per feed: exact row count and a HyperLogLog++ estimate of distinct raw
    keys.  ``rsd`` 0.005 keeps the estimate well within 2% of the truth; the
    sketch merges per task, so the result does not depend on partitioning."""
    parts = []
    for feed in FEED_COLUMNS:
        parts.append(feeds[feed].agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(feed_key_text(feed), rsd).cast("double").alias("distinct_keys"))
            .select(F.lit(feed).alias("feed"), "rows", "distinct_keys"))
    return _union(parts)


def hot_keys(credits: DataFrame, min_share: float = 0.01,
             columns: tuple[str, ...] = ("tconst", "nconst")) -> DataFrame:
    """Keys carrying at least ``min_share`` of all rows, per key column, with
    their share.  Rows without a key count in the total only.  Counts are exact (partial aggregation per task), so a
    reported share is the true share."""
    total = credits.count()
    parts = []
    for c in columns:
        counts = credits.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("key")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counts.where(F.col("_n") >= F.lit(min_share * total)).select(
            F.lit(c).alias("column_name"), "key", (F.col("_n") / F.lit(max(total, 1))).alias("share")))
    return _union(parts)
