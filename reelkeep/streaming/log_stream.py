"""Continuous backup-log appends: posted entries arrive as a file stream and
accepted ones are appended to the log table by Spark's Parquet file sink.

The sink records every committed batch in its metadata log, and readers of
the folder see only committed files, so a batch replayed after a restart
never appears twice.  Validation is a per-row projection: no state is kept.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelkeep.plans.backup_log import log_append
from reelkeep.session import FILES_PER_BATCH, stream_reader


def start_log_stream(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                     files_per_batch: int = FILES_PER_BATCH, available_now: bool = True):
    """Start appending the accepted posts found under ``source`` to ``log_path``."""
    schema = spark.read.parquet(source).schema
    reader, folder = stream_reader(spark, source, schema, files_per_batch)
    posts = reader.parquet(folder)
    writer = (log_append(posts).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", log_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
