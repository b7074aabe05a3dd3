"""The catalogue load: seven raw feeds into thirteen keyed tables.

For each table: scan the feed (only the columns it needs), clean and type the
fields, explode comma lists, check foreign keys with equi-joins, check column
rules, and keep the first eligible candidate per key that is not already stored.
Parents load before children; children are checked against the complete parent
tables as stored, which also cuts the lineage between levels.

Two sets of keys are stored on the way: those that children refer to and parents
lack, and those with rejected or several candidates.  Both are small in most
feeds.  Looking candidates up in them spares an exchange of all rows; where they
are large, the rows are exchanged as usual.  What a load adds to stored tables is
found from keys alone.

Every candidate gets exactly one outcome - orphaned, invalid, duplicate or
inserted.  The load writes each new row once, to its table.  Of all candidates it
keeps only keys, places and outcomes, from which the quarantine of rule-breaking
candidates, the load report and the audits come.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkeep.functions.text import (
    INT16, INT32, INT_PATTERN, NULL_MARKER, clean, dec_out_of_range, dec_value, int_of_cleaned, list_items,
)
from reelkeep.operators.constraints import (
    ELIGIBLE, INVALID, ORPHANED, bad_id, judge, quarantine_rows, too_long, violations,
)
from reelkeep.operators.keys import first_per_key, insert_ignore_rows
from reelkeep.session import child_names
from reelkeep.sources.tables import (
    append_table, declared_schema, read_table, table_exists, write_version,
)
from reelkeep.specs import LOAD_ORDER, TABLES, TableSpec, ancestors

# ---------------------------------------------------------------------------
# Candidates: one function per table, from the raw feed to typed rows plus the
# column rules each row breaks.  Keys are taken raw (never trimmed).
# ---------------------------------------------------------------------------


def _staged(df: DataFrame, keep: list[Column | str], texts: list[str], ints: list[str]) -> DataFrame:
    """Clean every text field once, then parse the integer fields once.

    Later expressions refer to these columns instead of repeating the
    cleaning, so each field is trimmed and parsed a single time per row.
    ``_c_<f>`` is clean(f); ``_v_<f>`` is int(f); ``_x_<f>`` flags an integer
    beyond 64 bits."""
    cleaned = df.select(*keep, *[clean(f).alias(f"_c_{f}") for f in sorted(set(texts) | set(ints))])
    return cleaned.select("*", *[int_of_cleaned(F.col(f"_c_{f}")).alias(f"_v_{f}") for f in ints]).select(
        "*", *[F.coalesce(F.col(f"_v_{f}").isNull() & F.col(f"_c_{f}").rlike(INT_PATTERN), F.lit(False))
               .alias(f"_x_{f}") for f in ints])


def _text(f: str) -> Column:
    return F.col(f"_c_{f}")


def _required(f: str) -> Column:
    """Required text: cleaned, or the two-character null marker when null."""
    return F.coalesce(_text(f), F.lit(NULL_MARKER))


def _narrow(f: str, bounds: tuple[int, int], spark_type: str) -> Column:
    v = F.col(f"_v_{f}")
    return F.when(v.between(*bounds), v).cast(spark_type)


def _range_break(f: str, bounds: tuple[int, int]) -> Column:
    v = F.col(f"_v_{f}")
    return F.col(f"_x_{f}") | F.coalesce(~v.between(*bounds), F.lit(False))


def _int_rule(column: str, field: str, bounds: tuple[int, int]) -> tuple[str, str, Column]:
    return (column, "range", _range_break(field, bounds))


def _ordering_rules(field: str) -> list[tuple[str, str, Column]]:
    overflow = _range_break(field, INT32)
    return [("ordering", "not_null", F.col(f"_v_{field}").isNull() & ~overflow), ("ordering", "range", overflow)]


def _exploded(df: DataFrame, list_field: str, item_name: str, *cols: Column | str) -> DataFrame:
    """One row per list item, ``item_no`` counting kept items from 1."""
    return (df.select("line_no", *cols, F.posexplode(list_items(list_field)).alias("_pos", item_name))
            .withColumn("item_no", (F.col("_pos") + 1).cast("int")).drop("_pos"))


def title_basics_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    f = _staged(feeds["title_feed"], ["line_no", "tconst"],
                ["titleType", "primaryTitle", "originalTitle", "isAdult"],
                ["startYear", "endYear", "runtimeMinutes"])
    titletype = _required("titleType")
    return f.select(
        "line_no", F.lit(0).alias("item_no"), F.col("tconst"),
        titletype.alias("titletype"),
        _required("primaryTitle").alias("primarytitle"),
        _required("originalTitle").alias("originaltitle"),
        F.coalesce(_text("isAdult") == F.lit("1"), F.lit(False)).alias("isadult"),
        _narrow("startYear", INT16, "smallint").alias("startyear"),
        _narrow("endYear", INT16, "smallint").alias("endyear"),
        _narrow("runtimeMinutes", INT32, "int").alias("runtimeminutes"),
        violations([
            ("tconst", "length", bad_id(F.col("tconst"))),
            ("titletype", "length", too_long(titletype, 64)),
            _int_rule("startyear", "startYear", INT16),
            _int_rule("endyear", "endYear", INT16),
            _int_rule("runtimeminutes", "runtimeMinutes", INT32),
        ]).alias("_violations"))


def basics_genres_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    f = _staged(feeds["title_feed"], ["line_no", "tconst", "genres"], ["primaryTitle"], [])
    df = _exploded(f, "genres", "genre", "tconst", _required("primaryTitle").alias("primarytitle"))
    return df.select("line_no", "item_no", "tconst", "primarytitle", "genre",
                     violations([("genre", "length", too_long(F.col("genre"), 64))]).alias("_violations"))


def name_basics_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    f = _staged(feeds["name_feed"], ["line_no", "nconst"], ["primaryName"], ["birthYear", "deathYear"])
    name = _required("primaryName")
    return f.select(
        "line_no", F.lit(0).alias("item_no"), F.col("nconst"), name.alias("primaryname"),
        _narrow("birthYear", INT16, "smallint").alias("birthyear"),
        _narrow("deathYear", INT16, "smallint").alias("deathyear"),
        violations([
            ("nconst", "length", bad_id(F.col("nconst"))),
            ("primaryname", "length", too_long(name, 512)),
            _int_rule("birthyear", "birthYear", INT16),
            _int_rule("deathyear", "deathYear", INT16),
        ]).alias("_violations"))


def name_professions_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    df = _exploded(feeds["name_feed"], "primaryProfession", "profession", "nconst")
    return df.select("line_no", "item_no", "nconst", "profession",
                     violations([("profession", "length", too_long(F.col("profession"), 64))]).alias("_violations"))


def name_known_for_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    df = _exploded(feeds["name_feed"], "knownForTitles", "tconst", "nconst")
    return df.select("line_no", "item_no", "nconst", "tconst",
                     violations([("nconst", "length", bad_id(F.col("nconst"))),
                                 ("tconst", "length", bad_id(F.col("tconst")))]).alias("_violations"))


def akas_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    f = _staged(feeds["aka_feed"], ["line_no", "titleId"], ["title", "region", "isOriginalTitle"], ["ordering"])
    region = _text("region")
    return f.select(
        "line_no", F.lit(0).alias("item_no"), F.col("titleId").alias("titleid"),
        F.col("_v_ordering").alias("ordering"),
        _required("title").alias("title"), region.alias("region"),
        F.coalesce(_text("isOriginalTitle") == F.lit("1"), F.lit(False)).alias("isoriginaltitle"),
        violations(_ordering_rules("ordering") + [("region", "length", too_long(region, 64))]).alias("_violations"))


def _aka_items(feeds: Mapping[str, DataFrame], list_field: str, item_name: str) -> DataFrame:
    f = _staged(feeds["aka_feed"], ["line_no", "titleId", list_field], [], ["ordering"])
    df = _exploded(f, list_field, item_name, F.col("titleId").alias("titleid"),
                   F.col("_v_ordering").alias("ordering"))
    return df.select("line_no", "item_no", "titleid", "ordering", item_name,
                     violations([]).alias("_violations"))


def aka_types_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return _aka_items(feeds, "types", "type")


def aka_attributes_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return _aka_items(feeds, "attributes", "attribute")


def _crew(feeds: Mapping[str, DataFrame], list_field: str) -> DataFrame:
    df = _exploded(feeds["crew_feed"], list_field, "nconst", "tconst")
    return df.select("line_no", "item_no", "tconst", "nconst", violations([]).alias("_violations"))


def crew_directors_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return _crew(feeds, "directors")


def crew_writers_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return _crew(feeds, "writers")


def episodes_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    f = _staged(feeds["episode_feed"], ["line_no", "tconst"], ["parentTconst"], ["seasonNumber", "episodeNumber"])
    parent = _text("parentTconst")
    return f.select(
        "line_no", F.lit(0).alias("item_no"), F.col("tconst"), parent.alias("parenttconst"),
        _narrow("seasonNumber", INT32, "int").alias("seasonnumber"),
        _narrow("episodeNumber", INT32, "int").alias("episodenumber"),
        violations([
            ("parenttconst", "not_null", parent.isNull()),
            _int_rule("seasonnumber", "seasonNumber", INT32),
            _int_rule("episodenumber", "episodeNumber", INT32),
        ]).alias("_violations"))


def principals_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    f = _staged(feeds["principal_feed"], ["line_no", "tconst", "nconst"], ["category", "job", "characters"],
                ["ordering"])
    category, job = _required("category"), _text("job")
    return f.select(
        "line_no", F.lit(0).alias("item_no"), F.col("tconst"), F.col("_v_ordering").alias("ordering"),
        F.col("nconst"), category.alias("category"), job.alias("job"), _text("characters").alias("characters"),
        violations(_ordering_rules("ordering") + [
            ("category", "length", too_long(category, 64)),
            ("job", "length", too_long(job, 512)),
        ]).alias("_violations"))


def ratings_candidates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    f = _staged(feeds["rating_feed"], ["line_no", "tconst", "averageRating"], [], ["numVotes"])
    f = f.select("*", dec_value("averageRating").alias("_rating"),
                 dec_out_of_range("averageRating").alias("_rating_break"))
    return f.select(
        "line_no", F.lit(0).alias("item_no"), F.col("tconst"),
        F.coalesce(F.col("_rating"), F.lit(0).cast("decimal(3,1)")).alias("averagerating"),
        F.coalesce(_narrow("numVotes", INT32, "int"),
                   F.when(~_range_break("numVotes", INT32), F.lit(0))).alias("numvotes"),
        violations([
            ("averagerating", "range", F.col("_rating_break")),
            _int_rule("numvotes", "numVotes", INT32),
        ]).alias("_violations"))


CANDIDATES: dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]] = {
    "title_basics": title_basics_candidates,
    "name_basics": name_basics_candidates,
    "basics_genres": basics_genres_candidates,
    "name_professions": name_professions_candidates,
    "name_known_for": name_known_for_candidates,
    "akas": akas_candidates,
    "crew_directors": crew_directors_candidates,
    "crew_writers": crew_writers_candidates,
    "episodes": episodes_candidates,
    "principals": principals_candidates,
    "ratings": ratings_candidates,
    "aka_types": aka_types_candidates,
    "aka_attributes": aka_attributes_candidates,
}


def typed_rows(df: DataFrame, spec: TableSpec, more: Sequence[Column] = ()) -> DataFrame:
    """Project to the table's declared columns, types and column metadata, and ``more`` columns."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
                       for f in declared_schema(spec.name).fields], *more)


def judged_candidates(name: str, feeds: Mapping[str, DataFrame], parents: Mapping[str, DataFrame],
                      absent: bool = False) -> DataFrame:
    """Candidates of table ``name`` with ``_fk_hits``, ``_violations`` and ``_status``.
    With ``absent``, ``parents`` holds the ``absent_keys`` of the parents."""
    return judge(CANDIDATES[name](feeds), TABLES[name], parents, absent)


def absent_keys(parent: DataFrame, name: str, children: Iterable[str], feeds: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct keys that table ``name``, stored as ``parent``, lacks although the feeds
    of ``children`` refer to them.  Lines without a candidate may add some."""
    key, sources = TABLES[name].key, {}
    for spec in map(TABLES.get, children):
        for columns in [fk.columns for fk in spec.foreign_keys if fk.parent == name]:
            # Lists need not be taken apart where the lines themselves hold the key.
            if spec.feed == TABLES[name].feed and spec.key[:len(key)] == columns:
                sources[spec.feed, key] = CANDIDATES[name](feeds).select(*key)
            elif set(columns) <= set(feeds[spec.feed].columns):
                sources[spec.feed, columns] = feeds[spec.feed].select(*columns)
            else:
                sources[spec.name, columns] = CANDIDATES[spec.name](feeds).select(*columns)
    references = _union([df.toDF(*key) for df in sources.values()]).distinct().dropna()
    return references.join(parent.select(*key), list(key), "left_anti")


def outcomes(judged: DataFrame, spec: TableSpec) -> DataFrame:
    """What became of every candidate: its place, key, references and status."""
    columns = dict.fromkeys([*spec.key, *[c for fk in spec.foreign_keys for c in fk.columns]])
    return judged.select("line_no", "item_no", *columns, "_fk_hits", "_violations", "_status")


def count_outcomes(judged: DataFrame, spec: TableSpec) -> DataFrame:
    """Attempted, orphaned, invalid and eligible candidates of a table."""
    def total(*status: str) -> Column:
        return F.count_if(F.col("_status").isin(*status))

    return judged.agg(F.count(F.lit(1)).alias("attempted"), total(ORPHANED).alias("orphaned"),
                      total(INVALID).alias("invalid"), total(ELIGIBLE).alias("eligible")
                      ).select(F.lit(spec.name).alias("table_name"), "*")


def new_rows(judged: DataFrame, spec: TableSpec, stored: DataFrame | None) -> DataFrame:
    """The rows a load inserts: first eligible candidate per key (by line, then
    list position) whose key is not already stored.

    Ineligible candidates come last in their key and are dropped afterwards: a filter
    before the ranking would parse every field once more."""
    ranked = judged.withColumn("_ineligible", F.col("_status") != ELIGIBLE)
    order = ["_ineligible", "line_no", "item_no"]
    rows = first_per_key(ranked, spec.key, order) if stored is None else insert_ignore_rows(stored, ranked, spec.key, order)
    return typed_rows(rows.where(~F.col("_ineligible")), spec)


def first_lines(outcome: DataFrame, spec: TableSpec, stored: DataFrame | None = None) -> DataFrame:
    """Per key that is not ``stored`` the first line, ``_line``, with an eligible candidate.

    Candidates are reduced to their keys before these meet the stored ones."""
    first = outcome.where(F.col("_status") == ELIGIBLE).groupBy(*spec.key).agg(F.min("line_no").alias("_line"))
    return first if stored is None else first.join(stored.select(*spec.key), list(spec.key), "left_anti")


def rows_of_lines(candidates: DataFrame, first: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of a table with references, given the ``first_lines`` of its keys.

    Parents were looked up for keys and places alone, so the full rows are exchanged
    once, by key, and not at all where the key is the whole row."""
    if set(spec.key) == set(spec.columns):
        # Sorted, the files are a third smaller.
        return typed_rows(first, spec).sortWithinPartitions(*spec.key)
    # Equal keys of one line share their outcome, so the first candidate from that line on is the eligible one.
    later = candidates.join(first, list(spec.key)).where(F.col("line_no") >= F.col("_line"))
    return typed_rows(first_per_key(later, spec.key, ["line_no", "item_no"]), spec)


def unsettled_keys(outcome: DataFrame, spec: TableSpec) -> DataFrame:
    """The keys that do not have exactly one candidate, an eligible one, with the first
    ``_line`` that has an eligible one (null if none has)."""
    eligible = F.when(F.col("_status") == ELIGIBLE, F.col("line_no"))
    keys = outcome.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n"), F.min(eligible).alias("_line"))
    # Sorted, the keys take less room, so more of them can be broadcast.
    return keys.where((F.col("_n") > 1) | F.col("_line").isNull()).drop("_n").sortWithinPartitions(*spec.key)


def settled_rows(feeds: Mapping[str, DataFrame], unsettled: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows a load inserts into a new table, given the ``unsettled_keys`` of its outcomes.

    All other candidates are stored as they come.  Of the unsettled keys only the lines
    that may win are parsed and ranked, so most full rows are never exchanged.  Null
    keys are equal here, as they are in a ranking."""
    keys = unsettled.select(*[F.col(k).alias(f"_key_{k}") for k in spec.key], "_line")
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in spec.key])
    settled = CANDIDATES[spec.name](feeds).join(keys, same, "left_anti")
    lines = keys.select(F.col("_line").alias("line_no"))
    winning = CANDIDATES[spec.name]({spec.feed: feeds[spec.feed].join(lines, "line_no", "left_semi")})
    several = winning.join(keys, same & (F.col("line_no") == F.col("_line")))
    return typed_rows(settled, spec).unionByName(typed_rows(first_per_key(several, spec.key, ["item_no"]), spec))


# ---------------------------------------------------------------------------
# The load itself.
# ---------------------------------------------------------------------------

# Up to this many unsettled keys are sent to every executor, where they take some
# 100 MB.  With more of them, full rows are exchanged once, by key.
FEW_KEYS = 1_000_000


@dataclass
class LoadRun:
    """What one catalogue load wrote: where, and the per-table outcome counts."""
    spark: SparkSession
    warehouse: str
    run_id: str
    tables: list[str]
    # Schemas of what this run wrote, by folder under run_dir; known schemas
    # spare a schema-inference job on every read.
    schemas: dict[str, StructType] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.warehouse, name)

    def _read(self, part: str) -> DataFrame:
        reader = self.spark.read
        if part in self.schemas:
            reader = reader.schema(self.schemas[part])
        return reader.parquet(f"{self.run_dir}/{part}")

    def _write(self, df: DataFrame, part: str) -> None:
        self.schemas[part] = df.schema
        df.write.mode("errorifexists").parquet(f"{self.run_dir}/{part}")

    def judged(self, name: str) -> DataFrame:
        return self._read(f"judged/{name}")

    def absent(self, name: str) -> dict[str, DataFrame]:
        """The ``absent_keys`` of each parent of table ``name``, as this run found them."""
        return {fk.parent: self._read(f"absent/{fk.parent}-{TABLES[name].level}") for fk in TABLES[name].foreign_keys}

    def inserted_lines(self, name: str) -> DataFrame:
        """The keys this run had to insert into table ``name``, with their first line."""
        part = f"new/{name}"
        return self._read(part) if part in self.schemas else first_lines(self.judged(name), TABLES[name])

    @property
    def run_dir(self) -> str:
        return f"{self.warehouse}/_runs/{self.run_id}"

    def report(self) -> DataFrame:
        return self._read("report")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")

    def row_counts(self) -> DataFrame:
        """table_name and rows stored, for every table of this run."""
        return self.report().select("table_name", "rows")


def load_catalog(spark: SparkSession, feeds: Mapping[str, DataFrame], warehouse: str,
                 tables: Iterable[str] | None = None, with_parents: bool = False,
                 parallel_tables: int = 8, continues: LoadRun | None = None) -> LoadRun:
    """Load ``tables`` (default: all 13) from ``feeds`` into ``warehouse``.

    Tables are loaded parents first.  A table's parents must either be loaded
    in the same run or be stored already; with ``with_parents`` any missing
    ancestor is loaded too.  Stored rows always win over feed rows with the
    same key, so loading again over the same feeds inserts nothing.

    ``continues`` names an earlier run that had seen only part of these feeds.
    Rows that it stored give way to earlier lines that it had missed or held for
    orphans, so both runs together store what one whole load would.

    Writes, per run: each table's new rows (appended), the outcome of every
    candidate, the quarantine and the load report.  Up to ``parallel_tables``
    tables of the same level are loaded at once."""
    wanted = set(tables or LOAD_ORDER)
    unknown = wanted - set(TABLES)
    if unknown:
        raise ValueError(f"unknown tables: {sorted(unknown)}")
    if with_parents:
        for name in list(wanted):
            wanted.update(ancestors(name))
    order = [t for t in LOAD_ORDER if t in wanted]
    # Run ids sort by the time at which the runs began.
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
    run = LoadRun(spark, warehouse.rstrip("/"), run_id, order)
    before = _row_counts(spark, warehouse, order)

    def find_absent(parent: str, children: list[str]) -> None:
        keys = absent_keys(read_table(spark, warehouse, parent), parent, children, feeds)
        run._write(keys, f"absent/{parent}-{TABLES[children[0]].level}")

    def load_one(name: str) -> None:
        spec = TABLES[name]
        judged = judged_candidates(name, feeds, run.absent(name), absent=True)
        stored = read_table(spark, warehouse, name) if table_exists(spark, warehouse, name) else None
        run._write(outcomes(judged, spec), f"judged/{name}")
        outcome = run.judged(name)
        if stored is not None:
            run._write(first_lines(outcome, spec, stored), f"new/{name}")
            if continues and name in continues.tables and _replace_later_lines(
                    judged, CANDIDATES[name](feeds), spec, stored, continues, run):
                return
            if run.inserted_lines(name).isEmpty():
                return
        few = False
        if stored is None and set(spec.key) != set(spec.columns):
            run._write(unsettled_keys(outcome, spec), f"unsettled/{name}")
            unsettled = run._read(f"unsettled/{name}")
            few = unsettled.count() <= FEW_KEYS
        if few:
            rows = settled_rows(feeds, F.broadcast(unsettled), spec)
        elif spec.foreign_keys:
            rows = rows_of_lines(CANDIDATES[name](feeds), run.inserted_lines(name), spec)
        else:
            rows = new_rows(judged, spec, stored)
        # The first append creates the table (an empty result still writes
        # its schema).
        append_table(rows, warehouse, name)

    # Tables of one level do not depend on each other: submit their jobs
    # together so the scheduler can fill the cluster; levels run in order.
    for level in sorted({TABLES[n].level for n in order}):
        names = [n for n in order if TABLES[n].level == level]
        children: dict[str, list[str]] = {}
        for name in names:
            needed = sorted({fk.parent for fk in TABLES[name].foreign_keys})
            missing = [p for p in needed if not table_exists(spark, warehouse, p)]
            if missing:
                raise ValueError(f"{name} needs stored parent tables: {', '.join(missing)}")
            for parent in needed:
                children.setdefault(parent, []).append(name)
        with ThreadPoolExecutor(max_workers=min(parallel_tables, len(names))) as pool:
            for future in [pool.submit(find_absent, p, c) for p, c in children.items()]:
                future.result()
            for future in [pool.submit(load_one, n) for n in names]:
                future.result()
    # Quarantine and report for all tables at once: one job each.
    run._write(_union([quarantine_rows(run.judged(n), n) for n in order]), "quarantine")
    counts = _union([count_outcomes(run.judged(n), TABLES[n]) for n in order])
    after = _row_counts(spark, warehouse, order)
    sizes = spark.createDataFrame([(n, before[n], after[n]) for n in order],
                                  "table_name string, _before bigint, rows bigint")
    inserted = F.col("rows") - F.col("_before")
    # An eligible candidate that was not stored had its key taken.
    report = counts.join(sizes, "table_name").select(
        "table_name", "attempted", "orphaned", "invalid", (F.col("eligible") - inserted).alias("duplicate"),
        inserted.alias("inserted"), "rows")
    run._write(report.coalesce(1), "report")
    return run


def _replace_later_lines(judged: DataFrame, candidates: DataFrame, spec: TableSpec, stored: DataFrame,
                         earlier: LoadRun, run: LoadRun) -> bool:
    """Rewrite a table in which the run ``earlier`` stored a row although a line
    before it is now eligible.  False, and nothing is written, if there is none."""
    stored_then = earlier.inserted_lines(spec.name)
    first_now = first_lines(run.judged(spec.name), spec)
    before = stored_then.withColumnRenamed("_line", "_stored_line")
    if before.join(first_now, list(spec.key)).where(F.col("_line") < F.col("_stored_line")).isEmpty():
        return False
    others = stored.join(stored_then, list(spec.key), "left_anti")
    if spec.foreign_keys:
        rows = rows_of_lines(candidates, first_now.join(others.select(*spec.key), list(spec.key), "left_anti"), spec)
    else:
        rows = new_rows(judged, spec, others)
    whole = typed_rows(others, spec).unionByName(rows)
    write_version(whole, run.warehouse, spec.name)
    return True


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_counts(spark: SparkSession, warehouse: str, names: list[str]) -> dict[str, int]:
    """Row counts of stored tables, in one job; tables not written yet have 0."""
    stored = [n for n in names if table_exists(spark, warehouse, n)]
    counts: dict[str, int] = {}
    if stored:
        tagged = _union([read_table(spark, warehouse, n).select(F.lit(n).alias("t")) for n in stored])
        counts = {r["t"]: r["n"] for r in tagged.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {n: counts.get(n, 0) for n in names}


# ---------------------------------------------------------------------------
# Audits over the judged candidates of a run.
# ---------------------------------------------------------------------------


def check_constraints(run: LoadRun) -> DataFrame:
    """Violations by table, column and rule: foreign_key (the first reference
    that does not resolve), not_null / length / range for candidates passing
    their references, and duplicate_key for eligible candidates whose key was
    taken.  Only counts above zero."""
    parts = []
    for name in run.tables:
        spec = TABLES[name]
        judged = run.judged(name)
        if spec.foreign_keys:
            first_miss = F.array_position("_fk_hits", F.lit(False))
            fk_names = F.element_at(F.array(*[F.lit(",".join(fk.columns)) for fk in spec.foreign_keys]),
                                    first_miss.cast("int"))
            parts.append(judged.where(F.col("_status") == ORPHANED)
                         .groupBy(fk_names.alias("column_name")).count()
                         .select(F.lit(name).alias("table_name"), "column_name", F.lit("foreign_key").alias("rule"),
                                 F.col("count").alias("rows")))
        parts.append(quarantine_rows(judged, name).groupBy("table_name", "column_name", "rule").count()
                     .withColumnRenamed("count", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    dup = run.report().where(F.col("duplicate") > 0).select(
        "table_name", F.lit(None).cast("string").alias("column_name"), F.lit("duplicate_key").alias("rule"),
        F.col("duplicate").alias("rows"))
    key_names = F.create_map(*[x for t in TABLES.values() for x in (F.lit(t.name), F.lit(",".join(t.key)))])
    dup = dup.withColumn("column_name", key_names[F.col("table_name")])
    return out.unionByName(dup).where(F.col("rows") > 0)


def orphan_report(run: LoadRun) -> DataFrame:
    """Per child table and reference, each parent id that candidates point to
    but that is not stored, with the number of candidates pointing to it.
    Each reference is checked on its own; a null nullable reference is fine."""
    parts = []
    for name in run.tables:
        spec = TABLES[name]
        judged = run.judged(name)
        for i, fk in enumerate(spec.foreign_keys):
            texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fk.columns]
            missing_key = texts[0] if len(texts) == 1 else F.concat_ws("/", *texts)
            parts.append(judged.where(~F.col("_fk_hits")[i])
                         .groupBy(missing_key.alias("missing_key")).count()
                         .select(F.lit(name).alias("table_name"), F.lit("/".join(fk.columns)).alias("column_name"),
                                 "missing_key", F.col("count").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# The quarantines of all runs as one history.
# ---------------------------------------------------------------------------

QUARANTINE_SCHEMA = "table_name string, line_no bigint, item_no int, column_name string, rule string"


def finished_runs(spark: SparkSession, warehouse: str) -> list[str]:
    """Ids of the runs that wrote their quarantine and report, in the order they began."""
    runs = f"{warehouse.rstrip('/')}/_runs"
    return [run for run in child_names(spark, runs) if "_SUCCESS" in child_names(spark, f"{runs}/{run}/report")]


def quarantine_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Candidates rejected in every finished run (``run_no`` from 1), for each
    table, column and rule that any run saw broken; 0 where a run did not.

    Counts per run and rule are taken first.  Zeros are then filled in from a map
    of runs to counts, one per rule, so runs and rules are never multiplied out
    by a join."""
    runs = finished_runs(spark, warehouse)
    schema = "run_no int, table_name string, column_name string, rule string, rejects bigint"
    if not runs:
        return spark.createDataFrame([], schema)
    root = f"{warehouse.rstrip('/')}/_runs"
    rows = spark.read.schema(QUARANTINE_SCHEMA).parquet(*[f"{root}/{run}/quarantine" for run in runs])
    run_id = F.regexp_extract(F.col("_metadata.file_path"), r"/_runs/([^/]+)/quarantine/", 1)
    counts = rows.groupBy(run_id.alias("run"), "table_name", "column_name", "rule").agg(
        F.count(F.lit(1)).alias("rejects"))
    by_rule = counts.groupBy("table_name", "column_name", "rule").agg(
        F.map_from_entries(F.collect_list(F.struct("run", "rejects"))).alias("by_run"))
    each = by_rule.select("*", F.posexplode(F.array(*map(F.lit, runs))).alias("at", "run"))
    return each.select((F.col("at") + 1).cast("int").alias("run_no"), "table_name", "column_name", "rule",
                       F.coalesce(F.try_element_at("by_run", F.col("run")), F.lit(0)).alias("rejects"))
