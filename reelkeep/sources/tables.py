"""Stored tables: Parquet folders under a warehouse folder, one per table.

Column length limits are kept as field metadata (``max_length``); Spark does
not enforce them, the loaders do.  Writes only ever append new files or write
new folders, so a table being read is never overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelkeep.session import path_exists
from reelkeep.specs import TABLES, WIDENED_COLUMNS


def table_dir(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def declared_schema(name: str, widened: bool = False) -> StructType:
    """The stored schema of a catalogue table, with ``max_length`` metadata on
    bounded text columns (the original limits unless ``widened``)."""
    spec = TABLES[name]
    fields = []
    for f in spec.schema.fields:
        limit = spec.lengths.get(f.name)
        if not widened and (name, f.name) in WIDENED_COLUMNS:
            limit = WIDENED_COLUMNS[(name, f.name)]
        meta = {"max_length": limit} if limit else {}
        fields.append(StructField(f.name, f.dataType, True, meta))
    return StructType(fields)


def table_exists(spark: SparkSession, warehouse: str, name: str) -> bool:
    return path_exists(spark, _current_version(spark, warehouse, name))


def create_table(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Create an empty table at ``path`` unless one exists.  True if created."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


def create_tables(spark: SparkSession, warehouse: str, names: Iterable[str] | None = None) -> list[str]:
    """Create the empty catalogue tables that do not exist yet (idempotent).
    Returns the names created."""
    created = []
    for name in names or TABLES:
        if create_table(spark, _current_version(spark, warehouse, name), declared_schema(name)):
            created.append(name)
    return created


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The current version of a stored catalogue table.

    A table as first created is read with its declared schema, which saves the
    footer-reading job that schema inference would start for every read; a
    widened one has its own column limits."""
    path = _current_version(spark, warehouse, name)
    if path == table_dir(warehouse, name):
        return spark.read.schema(declared_schema(name)).parquet(path)
    return spark.read.parquet(path)


def append_table(df: DataFrame, warehouse: str, name: str) -> None:
    """Append rows to the current version of a catalogue table, creating it if needed."""
    spark = df.sparkSession
    path = _current_version(spark, warehouse, name)
    if path != table_dir(warehouse, name):
        limits = {f.name: f.metadata for f in spark.read.parquet(path).schema.fields}
        df = df.select(*[F.col(c).alias(c, metadata=limits[c]) for c in df.columns])
    df.write.mode("append").parquet(path)


def write_version(df: DataFrame, warehouse: str, name: str) -> None:
    """Replace a catalogue table by a new version, which keeps its column limits."""
    spark = df.sparkSession
    limits = {f.name: f.metadata for f in read_table(spark, warehouse, name).schema.fields}
    df = df.select(*[F.col(c).alias(c, metadata=limits[c]) for c in df.columns])
    df.write.mode("errorifexists").parquet(_next_version(spark, warehouse, name))


def append_rows(df: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Append ``df`` to the table at ``path`` without de-duplicating.

    With ``skip_empty`` an empty input writes nothing at all (no files).
    Returns whether anything was written."""
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("append").parquet(path)
    return True


def widen_columns(spark: SparkSession, warehouse: str,
                  columns: Iterable[tuple[str, str]] = tuple(WIDENED_COLUMNS)) -> DataFrame:
    """Drop the length limit of text ``columns`` (pairs of table and column),
    rewriting each affected table into a new version folder with all rows kept.

    Returns one row per widened column: table_name, column_name, rows (row
    count after the change) and max_length (null: unbounded).  Running it again
    finds nothing left to widen and reports the same."""
    by_table: dict[str, list[str]] = {}
    for table, column in columns:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, cols in by_table.items():
        current = _current_version(spark, warehouse, table)
        df = spark.read.parquet(current)
        bounded = [c for c in cols if "max_length" in df.schema[c].metadata]
        if bounded:
            # Parquet files cannot change column types in place: write a new
            # version with the limit removed from the column metadata.
            widened = df.select(*[F.col(c).cast("string").alias(c, metadata={}) if c in bounded else F.col(c)
                                  for c in df.columns])
            target = _next_version(spark, warehouse, table)
            widened.write.mode("errorifexists").parquet(target)
            df = spark.read.parquet(target)
        count = df.groupBy().count()
        for c in cols:
            limit = df.schema[c].metadata.get("max_length")
            parts.append(count.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                      F.col("count").alias("rows"),
                                      F.lit(limit).cast("int").alias("max_length")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _versions(spark: SparkSession, warehouse: str, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{warehouse.rstrip('/')}/_versions/{table}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(int(st.getPath().getName()) for st in fs.listStatus(root) if st.getPath().getName().isdigit())


def _current_version(spark: SparkSession, warehouse: str, table: str) -> str:
    versions = _versions(spark, warehouse, table)
    if versions:
        return f"{warehouse.rstrip('/')}/_versions/{table}/{versions[-1]}"
    return table_dir(warehouse, table)


def _next_version(spark: SparkSession, warehouse: str, table: str) -> str:
    versions = _versions(spark, warehouse, table)
    return f"{warehouse.rstrip('/')}/_versions/{table}/{(versions[-1] + 1) if versions else 1}"
