"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of input tables.  Its result is written to the shared checkpoint
folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkeep.llm import stages
from reelkeep.llm.common import stored
from reelkeep.session import table_path

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near duplicates", stages.keep_one_of_near_duplicates),
    ("repeated passages", stages.cut_repeated_passages),
    ("benchmark leaks", stages.drop_benchmark_leaks),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the packed sequences."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
