"""Continuous feed loads: feed rows arrive as a file stream, and each micro-batch
is judged like a batch load.

Every micro-batch writes, into its own folder ``batch=<id>``, the rows that win
their key within the batch, with their place in the feed.  The table is the row
with the earliest place per key, so it does not matter in which order files
arrive or how they fall into batches, and a micro-batch reads no earlier one.

Restart safety: Structured Streaming's checkpoint records which batches are done;
a batch replayed after a failure replaces its folder with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from reelkeep.operators.constraints import ELIGIBLE, quarantine_rows
from reelkeep.operators.keys import first_per_key
from reelkeep.session import FILES_PER_BATCH, stream_reader
from reelkeep.plans.catalog import judged_candidates, typed_rows
from reelkeep.sources.tables import create_table, declared_schema, read_table
from reelkeep.specs import TABLES, feed_schema

BATCH = "batch"
PLACE = ["line_no", "item_no"]


def _stored_schema(name: str) -> StructType:
    return StructType([*declared_schema(name).fields, *[StructField(c, LongType()) for c in PLACE]])


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table a stream has written so far (all batches)."""
    rows = spark.read.schema(_stored_schema(name).add(BATCH, IntegerType())).parquet(f"{root}/{name}")
    return first_per_key(rows, TABLES[name].key, [*PLACE, BATCH]).drop(*PLACE, BATCH)


def load_batch(batch: DataFrame, batch_id: int, name: str, warehouse: str, root: str) -> None:
    """Load one micro-batch of feed rows into table ``name`` under ``root``."""
    spark = batch.sparkSession
    spec = TABLES[name]
    parents = {fk.parent: read_table(spark, warehouse, fk.parent) for fk in spec.foreign_keys}
    # Judge the batch once (the parent joins run a single time) and keep it:
    # the new rows and the quarantine both read it.
    judged_path = f"{root}/_judged/{name}/{BATCH}={batch_id}"
    candidates = judged_candidates(name, {spec.feed: batch}, parents)
    candidates.write.mode("overwrite").parquet(judged_path)
    judged = spark.read.schema(candidates.schema).parquet(judged_path)
    winners = first_per_key(judged.where(F.col("_status") == ELIGIBLE), spec.key, PLACE)
    places = [F.col(c).cast("long").alias(c) for c in PLACE]
    typed_rows(winners, spec, places).write.mode("overwrite").parquet(f"{root}/{name}/{BATCH}={batch_id}")
    (quarantine_rows(judged, name).write.mode("overwrite")
     .parquet(f"{root}/_quarantine/{name}/{BATCH}={batch_id}"))


def start_feed_load(spark: SparkSession, source: str, name: str, warehouse: str, root: str,
                    checkpoint: str, files_per_batch: int = FILES_PER_BATCH, available_now: bool = True):
    """Start streaming the feed files under ``source`` into table ``name``.

    ``warehouse`` holds the parent tables (loaded in batch beforehand); the
    streamed table and its quarantine are written under ``root``."""
    spec = TABLES[name]
    # An empty batch gives the table its schema before any data.
    create_table(spark, f"{root}/{name}/{BATCH}=-1", _stored_schema(name))
    reader, folder = stream_reader(spark, source, feed_schema(spec.feed), files_per_batch)
    feed = reader.parquet(folder)
    writer = (feed.writeStream.foreachBatch(lambda df, bid: load_batch(df, bid, name, warehouse, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
