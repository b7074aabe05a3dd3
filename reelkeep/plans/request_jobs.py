"""Ready-to-run person-write jobs over a data folder holding ``write_requests``,
``name_feed`` and ``people_snapshots``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelkeep.plans import people as P
from reelkeep.plans import requests as R
from reelkeep.plans.catalog_jobs import load_name_basics
from reelkeep.session import new_folder, table_path


def _requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "write_requests"))


def _stored_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.latest_snapshot(spark.read.parquet(table_path(sf_dir, "people_snapshots")))


def scan_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.scan_requests(_requests(spark, sf_dir))


def validate_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.validate_records(_requests(spark, sf_dir))


def validate_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.validate_batches(_requests(spark, sf_dir))


def write_receipts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.write_receipts(_requests(spark, sf_dir))


def apply_write_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load name_basics from the person feed, apply all accepted requests and
    write the new table version and the receipts next to it."""
    people = load_name_basics(spark, sf_dir)
    requests = _requests(spark, sf_dir)
    out = new_folder(spark, "people")
    R.write_receipts(requests).write.parquet(f"{out}/receipts")
    R.apply_accepted(people, requests).write.parquet(f"{out}/name_basics")
    return spark.read.parquet(f"{out}/name_basics")


def apply_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply accepted items, each with its own mode, to the latest snapshot."""
    return R.apply_accepted(_stored_people(spark, sf_dir), _requests(spark, sf_dir))


def insert_ignore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted items as inserts into the latest snapshot."""
    return R.insert_all(_stored_people(spark, sf_dir), _requests(spark, sf_dir))


def upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted items as upserts into the latest snapshot."""
    return R.upsert_all(_stored_people(spark, sf_dir), _requests(spark, sf_dir))


def restore_to_time(spark: SparkSession, sf_dir: str,
                    target: datetime = datetime(2026, 11, 15, tzinfo=timezone.utc)) -> DataFrame:
    """Recover the person table as it stood at ``target`` into a new folder."""
    snapshots = spark.read.parquet(table_path(sf_dir, "people_snapshots"))
    out = new_folder(spark, "recovered-people")
    P.people_at(snapshots, _requests(spark, sf_dir), target).write.parquet(out)
    return spark.read.parquet(out)


def person_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of every person, from the feed and all accepted writes."""
    return P.person_history(load_name_basics(spark, sf_dir), _requests(spark, sf_dir))


def merge_delivery(old: DataFrame, requests: DataFrame, new: DataFrame) -> DataFrame:
    """Apply write requests to the old person table, merge the result with the new
    delivery and write the merged table."""
    out = new_folder(old.sparkSession, "merged-people")
    edited = R.apply_accepted(old, requests)
    edited.write.parquet(f"{out}/edited")
    stored = old.sparkSession.read.schema(edited.schema).parquet(f"{out}/edited")
    P.merge_delivery(old, stored, new).write.parquet(f"{out}/merged")
    return old.sparkSession.read.parquet(f"{out}/merged")
