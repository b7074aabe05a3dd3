"""Ready-to-run jobs over a folder of tables: each takes the session and the
folder, and returns the whole result of one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.llm import (
    binary_lengths, context_trees, decontamination, licences, main_text, near_duplicates, nearest, packing,
    periodic_runs, ranked_search, repeats, sharding, toxicity,
)
from reelkeep.session import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of equal row count along a Hilbert curve."""
    return sharding.shard_documents(_table(spark, folder, "documents"), 8).select(
        "*", F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return nearest.nearest_by_product(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without site templates."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def _remainder(column: str, divisor: int):
    """A stable fold number: CRC-32 of the id's text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_remainder("doc_id", 4) != 2)
    scored = toxicity.score_toxicity(docs, toxicity.learn_examples(docs, labels))
    return scored.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "evidence")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items repeated in documents, with the place of the best window."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def licence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences and licence notices in documents."""
    return licences.find_licences(_table(spark, folder, "documents"), licences.known_licences(spark))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 % of their three-word shingles, in groups."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), words=3, percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learned from four fifths of them."""
    held_out = _remainder("doc_id", 5) == 1
    return (context_trees.score_texts(_table(spark, folder, "documents"), ~held_out)
            .withColumn("held_out", held_out))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that stand earlier in the corpus."""
    return repeats.cut_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its number of periodic runs, the longest one (ties: the
    first, then the shortest period) and digests of all runs and of what is left."""
    found = periodic_runs.find_periodic_runs(docs)
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.when(a.length != b.length, b.length - a.length)
                                        .when(a.start != b.start, a.start - b.start)
                                        .otherwise(a.period - b.period).cast("int")), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"),
                                                               r.period.cast("string")), F.lit("\n")))
    return found.withColumn("longest", F.when(F.size("runs") > 0, longest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.search_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def binary_length_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as sequences of power-of-two lengths up to 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return binary_lengths.binary_sequences(_table(spark, folder, "documents"), vocabulary)
