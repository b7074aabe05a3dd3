"""Continuous person writes: requests arrive as a file stream in request order;
each micro-batch validates its requests, writes their receipts and applies the
accepted items to the current person table.

The table is kept as a base version plus one change folder per micro-batch
(``batch=<id>``), which holds for each person the item that wins within the
batch, with its rank.  The current table is the highest-ranking row per person,
so it does not matter in which order request files arrive or how they fall into
batches.  A micro-batch reads no earlier one and replaces its own folder, so a
replay after a restart writes the same rows again and no request counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkeep.operators.keys import RANK, apply_moves, last_per_key, ranked_moves
from reelkeep.plans import requests as R
from reelkeep.session import FILES_PER_BATCH, path_exists, stream_reader
from reelkeep.specs import PERSON_SCHEMA

BATCH = "batch"
COLUMNS = PERSON_SCHEMA.fieldNames()


def current_people(spark: SparkSession, base: DataFrame, changes_root: str) -> DataFrame:
    """The person table after every change batch."""
    return apply_moves(base.select(*COLUMNS), spark.read.parquet(changes_root), ["nconst"])


def _moves(requests: DataFrame) -> DataFrame:
    items = ranked_moves(R.accepted_items(requests), COLUMNS, ["request_id", "item_no"], "upsert")
    return last_per_key(items, ["nconst"], RANK)


def apply_batch(requests: DataFrame, batch_id: int, root: str) -> None:
    R.write_receipts(requests).write.mode("overwrite").parquet(f"{root}/receipts/{BATCH}={batch_id}")
    _moves(requests).write.mode("overwrite").parquet(f"{root}/changes/{BATCH}={batch_id}")


def start_person_writes(spark: SparkSession, source: str, root: str, checkpoint: str,
                        files_per_batch: int = FILES_PER_BATCH, available_now: bool = True):
    """Start storing what the request files under ``source`` change; see ``current_people``."""
    schema = spark.read.parquet(source).schema
    empty_path = f"{root}/changes/{BATCH}=-1"
    if not path_exists(spark, empty_path):
        _moves(spark.createDataFrame([], schema)).write.parquet(empty_path)
    reader, folder = stream_reader(spark, source, schema, files_per_batch)
    stream = reader.parquet(folder)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: apply_batch(df, bid, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
