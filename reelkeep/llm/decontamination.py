"""Benchmark passages inside documents, found by SimHash windows.

For every benchmark item, windows of the item's length are compared with it.
Only windows that share an anchor with an item can be similar enough, where the
anchors are so many of the item's shingles that a similar window cannot miss
them all.  The SimHash of each window is looked up in a multi-index: the 64 bits
are cut into four blocks, and two fingerprints within the radius differ by at
most a quarter of it in some block.  Candidates are confirmed by exact weighted
similarity of their shingles.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.common import stored

SHINGLE = 5
SPACE = r"[\x20\x09-\x0D]+"


def with_shingles(df: DataFrame, text_column: str) -> DataFrame:
    """Replace the text by ``shingles``: hashes of all runs of five lower-case
    words, in order, repeats included.  A shorter text is one shingle; a text
    without words has null."""
    def runs(words: Column) -> Column:
        return F.when(F.size(words) >= SHINGLE, F.transform(
            F.sequence(F.lit(0), F.size(words) - SHINGLE),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))
        ).when(F.size(words) > 0, F.array(F.xxhash64(words)))

    words = F.filter(F.split(F.lower(text_column), SPACE), lambda w: w != "")
    # The outer transform binds the words, so that the text is split once and not for every run.
    return df.withColumn("shingles", F.transform(F.array(words), runs)[0]).drop(text_column)


def fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of the shingles of each window: every bit is the weighted majority."""
    bits = [F.sum(F.shiftright("shingle", b).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"b{b}") for b in range(64)]
    print_ = F.lit(0).cast("long")
    for b in range(64):
        print_ = print_.bitwiseOR(F.shiftleft((F.col(f"b{b}") > 0).cast("long"), b))
    return (windows.select(*keys, F.explode("shingles").alias("shingle")).groupBy(*keys).agg(*bits)
            .select(*keys, print_.alias("fingerprint")))


def block_keys(fingerprint: str) -> Column:
    """The four 16-bit blocks of a fingerprint, each marked with its place."""
    return F.array(*[F.shiftright(fingerprint, 16 * b).bitwiseAND(F.lit(0xFFFF)) + (b << 16) for b in range(4)])


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 15,
               id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text") -> DataFrame:
    """Windows of documents that repeat benchmark items.

    Returns a row per document and item: both ids, ``word`` (place of the best
    window, from 0) and ``similarity`` (weighted Jaccard over five-word shingles,
    at least ``similarity``).  Every fingerprint within ``radius`` bits of an item
    is checked; unrelated passages at the very threshold can lie beyond it.

    Items of fewer than five words match only documents that consist of the same
    words.  Null and empty texts match nothing.  Repeated rows count once; a null
    id is an id like any other.  Other columns are ignored."""
    items = stored(with_shingles(benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("t"))
                                 .distinct(), "t").withColumn("key", F.xxhash64("item", "shingles")), "items")
    size = F.size("shingles")
    # A window that is similar enough lacks at most this many of the item's shingles.
    spare = F.floor(size * (1 - similarity) + 1e-9).cast("int")
    placed = F.transform("shingles", lambda s, i: F.struct(s.alias("shingle"), i.alias("at")))
    anchors = stored(items.select("key", size.alias("size"), F.explode(
        F.slice(F.array_sort(placed), 1, spare + 1)).alias("a")).select("key", "size", "a.shingle", "a.at"), "anchors")

    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("t"))
    hits = (with_shingles(named, "t").select("id", F.posexplode("shingles").alias("pos", "shingle"))
            .join(anchors, "shingle"))
    starts = stored(hits.select("id", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"), "size")
                    .groupBy("id").agg(F.collect_set(F.struct("start", "size")).alias("starts")), "window-starts")
    found = named.join(starts.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id"))).drop("_id")
    windows = stored(
        with_shingles(found, "t").select("id", "shingles", F.explode("starts").alias("w"))
        .select("id", "w.start", "w.size", F.expr("slice(shingles, w.start + 1, w.size)").alias("shingles"))
        .withColumn("window", F.xxhash64("shingles")), "windows")

    # Equal windows are compared once.
    different = windows.dropDuplicates(["window"]).select("window", "shingles")
    near = [sum(1 << b for b in flips) for n in range(radius // 4 + 1) for flips in combinations(range(16), n)]
    indexed = (fingerprints(items, ["key"]).withColumn("block", F.explode(block_keys("fingerprint")))
               .select("key", F.col("fingerprint").alias("item_print"), "block"))
    flips = F.from_json(F.lit(str(near)), "array<bigint>")
    # Stored, so that the planner broadcasts it only if it is small.
    indexed = stored(indexed.withColumn("flip", F.explode(flips)).select(
        "key", "item_print", F.col("block").bitwiseXOR(F.col("flip")).alias("block")), "item-index")
    pairs = (fingerprints(different, ["window"]).withColumn("block", F.explode(block_keys("fingerprint")))
             .join(indexed, "block")
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= radius)
             .select("window", "key").distinct())

    def counted(df: DataFrame, key: str, n: str) -> DataFrame:
        return (df.select(key, F.size("shingles").alias(f"{n}_size"), F.explode("shingles").alias("shingle"))
                .groupBy(key, f"{n}_size", "shingle").agg(F.count("*").alias(n)))

    shared = (pairs.join(counted(different, "window", "here"), "window").join(counted(items, "key", "there"), ["key", "shingle"])
              .groupBy("window", "key", "here_size", "there_size").agg(F.sum(F.least("here", "there")).alias("both")))
    alike = F.col("both") / (F.col("here_size") + F.col("there_size") - F.col("both"))
    confirmed = shared.withColumn("similarity", alike).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    return (windows.select("id", "start", "window").join(confirmed.select("window", "key", "similarity"), "window")
            .join(items.select("key", "item"), "key").groupBy("id", "item").agg(best)
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column),
                    (-F.col("best.back")).alias("word"), "best.similarity"))
