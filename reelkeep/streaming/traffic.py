"""Continuous counts of the write service's traffic: requests, rejections and
written items per UTC day and route.

The counts are a streaming aggregation without a watermark: a request counts on
the day it was received, however late it arrives.  The state is one row per day
and route.  Each micro-batch writes all counts to a folder of its own; the one
with the highest number is current.  Spark restores the state from the
checkpoint, so a batch replayed after a stop writes the same counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.plans.requests import request_items
from reelkeep.session import FILES_PER_BATCH, child_names, stream_reader

BATCH = "batch="
SCHEMA = "day date, route string, requests bigint, rejected bigint, items bigint"


def traffic(requests: DataFrame) -> DataFrame:
    """Requests, rejected ones and items of accepted ones per day and route."""
    judged = request_items(requests.withColumn("received_at", F.col("received_at").cast("timestamp")), "received_at")
    days = F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int")
    return judged.groupBy(F.date_from_unix_date(days).alias("day"), "route").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("accepted")).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.size("items"))), F.lit(0)).alias("items"))


def current_traffic(spark: SparkSession, root: str) -> DataFrame:
    """The counts after the last finished micro-batch."""
    done = [int(name.removeprefix(BATCH)) for name in child_names(spark, root)
            if name.startswith(BATCH) and "_SUCCESS" in child_names(spark, f"{root}/{name}")]
    return spark.read.schema(SCHEMA).parquet(f"{root}/{BATCH}{max(done)}") if done else spark.createDataFrame([], SCHEMA)


def start_traffic(spark: SparkSession, source: str, root: str, checkpoint: str,
                  files_per_batch: int = FILES_PER_BATCH, available_now: bool = True):
    """Start counting the request files under ``source``; see ``current_traffic``."""
    reader, folder = stream_reader(spark, source, spark.read.parquet(source).schema, files_per_batch)

    def write(counts: DataFrame, batch_id: int) -> None:
        counts.coalesce(1).write.mode("overwrite").parquet(f"{root}/{BATCH}{batch_id}")

    writer = (traffic(reader.parquet(folder)).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
