"""Session helpers: a tuned SparkSession and shared scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: AQE for runtime re-planning (partition
# coalescing, skew-join splitting, broadcast conversion of small sides) and a
# UTC session so that zone-less timestamps are read as UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "reelkeep",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    one set on the SparkContext).  Only when none is configured - a local run
    or a test - is a private temporary folder created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="reelkeep-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder under the scratch root."""
    return f"{scratch_root(spark)}/reelkeep/{name}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of an input table ``name`` inside a data folder."""
    return os.path.join(sf_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(name for name in names if not name.endswith(".crc"))


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; an error if it exists."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, False).close()


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


FILES_PER_BATCH = 1000


def stream_reader(spark: SparkSession, path: str, schema, files_per_batch: int = FILES_PER_BATCH):
    """A Parquet file-stream reader for ``path`` and the folder to start it on.

    A file stream watches a folder; when ``path`` is a single file, the stream
    watches its folder restricted to that file name."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    # A file may arrive long after its own time stamp; none is too old to be read.
    # Spark therefore remembers every file it has read, so archive finished files from time to time.
    reader = reader.option("maxFileAge", "36500d")
    if is_directory(spark, path):
        return reader, path
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name), folder
