"""Reading the raw catalogue feeds: from Parquet tables, or from the original
tab-separated text files with a header line."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkeep.session import path_exists, table_path
from reelkeep.sources.lines import SPLIT, header_of, header_positions, join_splits, split_lines
from reelkeep.specs import FEED_COLUMNS, FEED_KEYS, feed_schema


class Feeds(Mapping[str, DataFrame]):
    """The seven feeds of a data folder, read lazily with their declared text
    schemas (every column a string, plus ``line_no``)."""

    def __init__(self, spark: SparkSession, folder: str,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark, self.folder = spark, folder
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in FEED_COLUMNS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.folder, name)
        return self._cache[name]

    def __iter__(self):
        return iter(FEED_COLUMNS)

    def __len__(self) -> int:
        return len(FEED_COLUMNS)

    def where(self, condition_by_feed: Mapping[str, object]) -> Feeds:
        """A view of the feeds with a filter applied to some of them."""
        return Feeds(self.spark, self.folder,
                     {name: self[name].where(cond) for name, cond in condition_by_feed.items()}
                     | {k: v for k, v in self._cache.items() if k not in condition_by_feed})


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed as a DataFrame with its declared text schema."""
    return spark.read.schema(feed_schema(name)).parquet(table_path(folder, name))


def read_tsv(spark: SparkSession, paths: str | Iterable[str], columns: Iterable[str],
             required: Iterable[str] = ()) -> DataFrame:
    """Read tab-separated text files with a header line, binding columns by
    header name and numbering data lines in file order.

    Every field is read as text, exactly as written: no trimming, quotes are
    ordinary characters and the null marker stays text.  A short line gives
    null for its missing fields.  A column named in ``required`` that is absent
    from the header is an error; any other absent column reads as null.  All
    files of one feed carry the same header line.  Files without any line give
    no rows.

    ``line_no`` counts data lines from 1 across the files in name order.  It
    comes from a first pass that counts the lines of each split (see
    ``reelkeep.sources.lines``), so the lines are not shuffled."""
    columns = list(columns)
    lines = split_lines(spark, paths)
    header = header_of(spark, sorted(lines.inputFiles()))
    at = header_positions(columns if header is None else header.split("\t"), columns, required)
    # Lines of one split are read by one task, in order: its first id and its
    # number of lines place each of them in the file.
    splits = lines.groupBy(*SPLIT).agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # Both windows see one row per split.
    before = F.sum("_n").over(Window.orderBy(*SPLIT).rowsBetween(Window.unboundedPreceding, -1))
    headers = F.dense_rank().over(Window.orderBy("_file"))
    starts = splits.select(*SPLIT, "_first", (F.coalesce(before, F.lit(0)) - headers + 1).alias("_before"))
    placed = join_splits(lines, starts)
    data = placed.where((F.col("_block") > 0) | (F.col("_mono") > F.col("_first")))
    fields = F.split("value", "\t", -1)
    return data.select(
        (F.col("_before") + F.col("_mono") - F.col("_first")).alias("line_no"),
        *[(F.try_element_at(fields, F.lit(at[c] + 1)) if c in at else F.lit(None).cast("string")).alias(c)
          for c in columns])


# The original text file of each feed.
FEED_FILES = {
    "title_feed": "title.basics.tsv",
    "name_feed": "name.basics.tsv",
    "aka_feed": "title.akas.tsv",
    "crew_feed": "title.crew.tsv",
    "episode_feed": "title.episode.tsv",
    "principal_feed": "title.principals.tsv",
    "rating_feed": "title.ratings.tsv",
}


def feeds_from_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven feeds of a folder of text files, told by file name.

    Each is a file such as ``title.basics.tsv``, a compressed one
    (``title.basics.tsv.gz``, read by one task) or a folder of that name with the
    parts.  A missing one is an error that names all that are missing."""
    found = {feed: [path for end in ("", ".gz", ".bz2") if path_exists(spark, path := f"{folder.rstrip('/')}/{name}{end}")]
             for feed, name in FEED_FILES.items()}
    missing = [FEED_FILES[feed] for feed, paths in found.items() if not paths]
    if missing:
        raise FileNotFoundError(f"missing in {folder}: {', '.join(missing)}")
    return {feed: read_tsv(spark, paths, FEED_COLUMNS[feed], required=FEED_KEYS[feed]) for feed, paths in found.items()}


def write_tsv(df: DataFrame, folder: str, columns: Iterable[str], parts: int = 1) -> None:
    """Write ``df`` as tab-separated text files with a header line each:
    ``parts`` files, rows in ``line_no`` order.  A tab or line break inside a
    field becomes a space.  Trailing null fields are left out of the line (a
    short line); a null followed by a value is written empty."""
    columns = list(columns)
    plain = df.select("line_no", *[F.translate(c, "\t\n\r", "   ").alias(c) for c in columns])
    fields = []
    for i, c in enumerate(columns):
        later = [F.col(x).isNotNull() for x in columns[i + 1:]]
        any_later = reduce(lambda a, b: a | b, later) if later else F.lit(False)
        fields.append(F.when(F.col(c).isNull() & any_later, F.lit("")).otherwise(F.col(c)))
    # concat_ws skips the remaining (trailing) nulls.
    write_lines(plain.select("line_no", F.concat_ws("\t", *fields).alias("line")), folder, "\t".join(columns), parts)


def write_quoted_tsv(df: DataFrame, folder: str, columns: Iterable[str], parts: int = 1) -> None:
    """Write ``df`` like ``write_tsv`` with every field in double quotes, inner ones
    doubled, so that fields are kept exactly; a null becomes an empty field."""
    columns = list(columns)
    fields = [F.coalesce(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))
              for c in columns]
    write_lines(df.select("line_no", F.concat_ws("\t", *fields).alias("line")), folder, "\t".join(columns), parts)


def write_lines(lines: DataFrame, folder: str, header: str, parts: int) -> None:
    """Write the column ``line`` in ``line_no`` order as text files under a header each."""
    ordered = lines.repartitionByRange(parts, "line_no").sortWithinPartitions("line_no")
    # The low 33 bits of this id count the rows of a partition, which becomes one file.
    first = F.monotonically_increasing_id() % (1 << 33) == 0
    ordered.select(F.concat(F.when(first, F.lit(header + "\n")).otherwise(F.lit("")), "line").alias("line")) \
        .write.mode("errorifexists").text(folder)
