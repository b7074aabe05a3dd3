"""Stages of a corpus pipeline: each takes (session, documents, folder of tables)
and returns the documents that it keeps, with their columns."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.llm import decontamination, near_duplicates, packing, repeats, toxicity
from reelkeep.llm.common import stored
from reelkeep.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.3) -> DataFrame:
    """Leave out documents whose toxicity reaches the threshold."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    index = toxicity.learn_examples(docs, labels)
    rows = docs.select(F.struct("*").alias("row"))
    return toxicity.score_toxicity(rows, index, text_column="row.text").where(F.col("toxicity") < threshold).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that repeat a benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))
    found = leaks.select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_leak"]), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences of 1,024 tokens, with their token ids."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Rows are told apart by a key of their own, stored with them so that all steps
    see the same one; a repeated or missing id loses no text.  Null and empty texts
    are like nothing and stay."""
    keyed = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "keyed")
    groups = near_duplicates.near_duplicate_groups(keyed.select("key", F.col("row.text").alias("text")), id_column="key")
    return keyed.join(groups.where("not kept").select("key"), "key", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in an earlier document, and count characters anew.
    A character that is cut in part goes as a whole."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select("doc_id", "text", F.struct(*others, F.isnull("text").alias("_no_text")).alias("row"))
    text = F.when(~F.col("row._no_text"), F.pandas_udf(_readable, "string")("kept"))
    cut = repeats.cut_repeats(rows, carried="row").withColumn("left", text)
    new = {"text": F.col("left"), "n_chars": F.length("left").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def _readable(data: pd.Series) -> pd.Series:
    return data.map(lambda b: bytes(b).decode("utf-8", "ignore"))
