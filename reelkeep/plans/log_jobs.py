"""Ready-to-run backup-log jobs over a data folder holding ``backup_posts``,
``log_entries`` and ``backup_manifests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkeep.plans import backup_log as L
from reelkeep.session import new_folder, table_path


def _read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def log_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate posted entries and append the accepted ones to a new log
    table; the rejected posts are written beside it."""
    posts = _read(spark, sf_dir, "backup_posts")
    out = new_folder(spark, "backup-log")
    L.rejected_posts(posts).write.parquet(f"{out}/rejected")
    L.log_append(posts).write.parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/log")


def log_public_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    return L.public_view(L.log_append(_read(spark, sf_dir, "backup_posts")))


def log_retain(spark: SparkSession, sf_dir: str, cap: int = L.DEFAULT_CAP) -> DataFrame:
    """Trim the stored log to its ``cap`` newest arrivals and write the result."""
    out = new_folder(spark, "backup-log")
    L.retain(_read(spark, sf_dir, "log_entries"), cap).write.parquet(out)
    return spark.read.parquet(out)


def log_tail(spark: SparkSession, sf_dir: str, limit: int = L.DEFAULT_LIMIT) -> DataFrame:
    return L.tail(_read(spark, sf_dir, "log_entries"), limit)


def manifest_to_log(spark: SparkSession, sf_dir: str, dbname: str = "catalog") -> DataFrame:
    """Entries for the newest backup of each manifest; rejects are written aside."""
    manifests = _read(spark, sf_dir, "backup_manifests")
    out = new_folder(spark, "manifests")
    L.rejected_manifests(manifests, dbname).write.parquet(f"{out}/rejected")
    return L.manifest_to_log(manifests, dbname)


def parse_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return L.parse_sizes(_read(spark, sf_dir, "backup_manifests"))


def backup_run_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append manifest entries to the stored log, trim it to 500 entries and
    write the new log; returns the retained entries newest first."""
    run = L.backup_run(_read(spark, sf_dir, "log_entries"), _read(spark, sf_dir, "backup_manifests"))
    out = new_folder(spark, "backup-log")
    run.write.parquet(out)
    return spark.read.parquet(out).select("position", "source", "ref", "id")


def backup_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    return L.backup_chain(L.log_append(_read(spark, sf_dir, "backup_posts")))


def expire_backups(spark: SparkSession, sf_dir: str, retain_full: int = 2, retain_diff: int = 3) -> DataFrame:
    """Which recorded backups the retention settings keep."""
    return L.expire_backups(L.log_append(_read(spark, sf_dir, "backup_posts")), retain_full, retain_diff)
