"""Bringing a stored catalogue up to date with a new delivery of the feeds.

A delivery is complete: rows that are no longer in it, or no longer valid, go,
and corrected values replace stored ones.  The thirteen tables depend on each
other, so they are replaced together.  A new delivery is loaded into a folder of
its own, compared with the current tables, and then published in one step.
Readers open one published version and never see a mix of two.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.plans.catalog import load_catalog
from reelkeep.session import child_names, create_file
from reelkeep.sources.tables import read_table
from reelkeep.specs import LOAD_ORDER, TABLES


class Catalogue(Mapping[str, DataFrame]):
    """The thirteen tables of one published version of the catalogue at ``root``."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        """Open ``version``, by default the latest one."""
        published = published_versions(spark, root)
        if not published:
            raise ValueError(f"no catalogue is published at {root}")
        self.spark, self.version = spark, published[-1] if version is None else version
        self.folder = version_folder(root, self.version)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        return read_table(self.spark, self.folder, name)

    def __iter__(self):
        return iter(LOAD_ORDER)

    def __len__(self) -> int:
        return len(LOAD_ORDER)


def version_folder(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def published_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name) for name in child_names(spark, f"{root.rstrip('/')}/_published"))


def publish(spark: SparkSession, root: str, version: int) -> None:
    """Make a loaded version the current one: its marker file appears at once or
    not at all, and a second writer of the same version fails."""
    create_file(spark, f"{root.rstrip('/')}/_published/{version}")


def key_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key of two versions of a table, ``change``: inserted, deleted, updated
    (another value differs; null equals null) or unchanged."""
    values = [c for c in new.columns if c not in key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, F.struct(F.lit(True).alias("here"), *values).alias(name))

    both = side(old, "_old").join(side(new, "_new"), list(key), "full_outer")
    change: Column = (F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted")
                      .when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged").otherwise("updated"))
    return both.select(*key, change.alias("change"))


def refresh_report(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, the number of keys inserted, updated, deleted and unchanged."""
    changes = [key_changes(old[name], new[name], TABLES[name].key).groupBy().agg(
        *[F.count_if(F.col("change") == kind).alias(kind) for kind in ("inserted", "updated", "deleted", "unchanged")]
    ).select(F.lit(name).alias("table_name"), "*") for name in LOAD_ORDER]
    return reduce(DataFrame.unionByName, changes)


def claim_version(spark: SparkSession, root: str) -> int:
    """A version number that no other refresh has used, finished or not."""
    version = max(map(int, child_names(spark, f"{root.rstrip('/')}/_claimed")), default=0) + 1
    create_file(spark, f"{root.rstrip('/')}/_claimed/{version}")
    return version


def refresh_catalog(spark: SparkSession, feeds: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Replace the catalogue at ``root`` by a load of ``feeds`` alone, and report
    what changed in each table.

    The first refresh of an empty root publishes the first version; all its keys
    count as inserted.  Older versions stay until someone removes them, so jobs
    that read them can finish.  If the load fails, the current version stays."""
    published = published_versions(spark, root)
    version = claim_version(spark, root)
    load_catalog(spark, feeds, version_folder(root, version))
    tables = {name: read_table(spark, version_folder(root, version), name) for name in LOAD_ORDER}
    old = Catalogue(spark, root) if published else {name: df.limit(0) for name, df in tables.items()}
    path = f"{version_folder(root, version)}/_changes"
    report = refresh_report(old, tables)
    report.coalesce(1).write.parquet(path)
    publish(spark, root, version)
    return spark.read.schema(report.schema).parquet(path)
