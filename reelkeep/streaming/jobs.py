"""Ready-to-run streaming jobs over a data folder: each streams a whole input
table to completion (``availableNow``) into fresh folders under the shared
scratch folder and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkeep.plans import catalog
from reelkeep.session import new_folder, table_path
from reelkeep.sources.feeds import Feeds
from reelkeep.streaming.feed_loads import start_feed_load, stream_table
from reelkeep.streaming.log_stream import start_log_stream
from reelkeep.streaming.person_writes import current_people, start_person_writes
from reelkeep.streaming.traffic import current_traffic, start_traffic


def _stream_feed(spark: SparkSession, sf_dir: str, name: str, parents: list[str]) -> DataFrame:
    warehouse = new_folder(spark, "catalog")
    if parents:
        catalog.load_catalog(spark, Feeds(spark, sf_dir), warehouse, parents)
    root = new_folder(spark, "stream")
    spec_feed = catalog.TABLES[name].feed
    query = start_feed_load(spark, table_path(sf_dir, spec_feed), name, warehouse, root, f"{root}/_checkpoint")
    query.awaitTermination()
    return stream_table(spark, root, name)


def stream_load_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the rating feed into the ratings table against batch-loaded titles."""
    return _stream_feed(spark, sf_dir, "ratings", ["title_basics"])


def stream_load_principals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the credits feed into the principals table against batch-loaded
    titles and people."""
    return _stream_feed(spark, sf_dir, "principals", ["title_basics", "name_basics"])


def stream_load_name_basics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the person feed into the name_basics table.  The first line per
    person id wins, in whatever order the files arrive, so the result equals the
    batch load."""
    return _stream_feed(spark, sf_dir, "name_basics", [])


def stream_write_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream write requests onto the person table loaded from the person feed."""
    warehouse = new_folder(spark, "catalog")
    run = catalog.load_catalog(spark, Feeds(spark, sf_dir), warehouse, ["name_basics"])
    base = run.table("name_basics")
    root = new_folder(spark, "person-writes")
    query = start_person_writes(spark, table_path(sf_dir, "write_requests"), root, f"{root}/_checkpoint")
    query.awaitTermination()
    return current_people(spark, base, f"{root}/changes")


def stream_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream posted backup-log entries into an append-only log table."""
    root = new_folder(spark, "log-stream")
    query = start_log_stream(spark, table_path(sf_dir, "backup_posts"), f"{root}/log", f"{root}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/log")


def stream_write_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream write requests into counts per day and route."""
    root = new_folder(spark, "write-traffic")
    query = start_traffic(spark, table_path(sf_dir, "write_requests"), f"{root}/counts", f"{root}/_checkpoint")
    query.awaitTermination()
    return current_traffic(spark, f"{root}/counts")
