"""Ready-to-run catalogue jobs: each takes a SparkSession and a data folder that
holds the raw feed tables, writes into a fresh warehouse folder under the
session's shared scratch folder, and returns its result as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelkeep.operators.constraints import reference_hits
from reelkeep.plans import catalog, columns, publish, strict
from reelkeep.sources.feeds import Feeds, feeds_from_files
from reelkeep.sources.tables import read_table, widen_columns
from reelkeep.session import new_folder
from reelkeep.specs import TABLES, ForeignKey, ancestors


def _load(spark: SparkSession, sf_dir: str, tables: Sequence[str] | None = None) -> catalog.LoadRun:
    return catalog.load_catalog(spark, Feeds(spark, sf_dir), new_folder(spark, "catalog"), tables,
                                with_parents=True)


def _loaded_table(name: str):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return _load(spark, sf_dir, [name]).table(name)
    job.__name__ = f"load_{name}"
    job.__doc__ = f"Load the feeds needed for {name} (and its parents) and return the stored table."
    return job


load_title_basics = _loaded_table("title_basics")
load_basics_genres = _loaded_table("basics_genres")
load_name_basics = _loaded_table("name_basics")
load_name_professions = _loaded_table("name_professions")
load_name_known_for = _loaded_table("name_known_for")
load_akas = _loaded_table("akas")
load_aka_types = _loaded_table("aka_types")
load_aka_attributes = _loaded_table("aka_attributes")
load_crew_directors = _loaded_table("crew_directors")
load_crew_writers = _loaded_table("crew_writers")
load_episodes = _loaded_table("episodes")
load_principals = _loaded_table("principals")
load_ratings = _loaded_table("ratings")


def bulk_load_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all seven feeds into the thirteen tables; rows stored per table."""
    return _load(spark, sf_dir).row_counts()


def load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outcome counts per table of a full load into empty tables."""
    return _load(spark, sf_dir).report().drop("rows")


def quarantine_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every candidate a full load rejects for a column rule, with the rule."""
    return _load(spark, sf_dir).quarantine()


def check_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violation counts by table, column and rule for a full load."""
    return catalog.check_constraints(_load(spark, sf_dir))


def orphan_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parent ids referenced by candidates but never loaded."""
    return catalog.orphan_report(_load(spark, sf_dir))


def reload_is_noop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load everything, then load again over the same feeds: nothing is inserted."""
    feeds = Feeds(spark, sf_dir)
    warehouse = new_folder(spark, "catalog")
    catalog.load_catalog(spark, feeds, warehouse)
    again = catalog.load_catalog(spark, feeds, warehouse)
    return again.report().select("table_name", "inserted", "rows")


DEFAULT_SUBSET = ("crew_directors", "crew_writers", "episodes", "principals", "ratings")


def load_subset(spark: SparkSession, sf_dir: str, tables: Sequence[str] = DEFAULT_SUBSET) -> DataFrame:
    """Load only ``tables``, checked against parents an earlier run stored."""
    feeds = Feeds(spark, sf_dir)
    warehouse = new_folder(spark, "catalog")
    parents = sorted({p for t in tables for p in ancestors(t)} - set(tables))
    catalog.load_catalog(spark, feeds, warehouse, parents, with_parents=True)
    return catalog.load_catalog(spark, feeds, warehouse, tables).row_counts()


def table_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Health check: row counts of title_basics, ratings and basics_genres."""
    run = _load(spark, sf_dir, ["title_basics", "basics_genres", "ratings"])
    tagged = None
    for name in ("title_basics", "ratings", "basics_genres"):
        part = run.table(name).select(F.lit(name).alias("t"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.count_if(F.col("t") == n).alias(f"cnt_{n}")
                        for n in ("title_basics", "ratings", "basics_genres")])


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, its rows and the characters in all its text columns."""
    def total(name: str) -> DataFrame:
        texts = [F.coalesce(F.length(f.name), F.lit(0)) for f in TABLES[name].schema if f.dataType == StringType()]
        return tables[name].agg(F.count(F.lit(1)).alias("rows"),
                                F.coalesce(F.sum(reduce(Column.__add__, texts).cast("bigint")), F.lit(0)).alias("text_length"))
    return reduce(DataFrame.unionByName, [total(name).select(F.lit(name).alias("table_name"), "*") for name in tables])


def load_catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seven original text files of a folder into the thirteen tables;
    rows and characters stored per table."""
    run = catalog.load_catalog(spark, feeds_from_files(spark, folder), new_folder(spark, "catalog"))
    return control_totals({name: run.table(name) for name in run.tables})


def strict_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every table strictly into an empty one, with the parents of a usual
    load: whether it was stored, and the first line that failed it."""
    feeds, target = Feeds(spark, sf_dir), new_folder(spark, "strict")
    run = catalog.load_catalog(spark, feeds, new_folder(spark, "catalog"))

    def outcome(name: str) -> tuple:
        try:
            strict.strict_load(spark, name, feeds, run.absent(name), target, absent=True)
        except strict.RuleBroken as broken:
            return name, "failed", 0, broken.line_no, broken.item_no
        return name, "loaded", read_table(spark, target, name).count(), None, None

    # Each table has its parents already, so all can load at once.
    with ThreadPoolExecutor(max_workers=8) as pool:
        outcomes = list(pool.map(outcome, run.tables))
    return spark.createDataFrame(outcomes, "table_name string, status string, rows bigint, line_no bigint, item_no int")


def _loaded(spark: SparkSession, sf_dir: str, *names: str) -> dict[str, DataFrame]:
    run = _load(spark, sf_dir, names)
    return {name: run.table(name) for name in run.tables}


def filmographies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every title a person worked on, with roles, year and rating."""
    return publish.filmographies(_loaded(spark, sf_dir, "principals", "crew_directors", "crew_writers", "ratings",
                                         "name_known_for"))


def series_guide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every series by season, with its rating and best episode."""
    return publish.series_guide(_loaded(spark, sf_dir, "episodes", "ratings"))


def title_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One complete record per title."""
    return publish.title_pages(_loaded(spark, sf_dir, "basics_genres", "akas", "crew_directors", "crew_writers",
                                       "episodes", "principals", "ratings"))


def collaboration_distance(spark: SparkSession, sf_dir: str, start: str = "nm0000042") -> DataFrame:
    """How many shared titles separate every credited person from ``start``."""
    return publish.collaboration_distance(_loaded(spark, sf_dir, "principals")["principals"], start)


def widen_title_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the title and alternative-title tables, then drop the length limit
    of their six bounded text columns."""
    run = _load(spark, sf_dir, ["title_basics", "basics_genres", "akas", "aka_types", "aka_attributes"])
    return widen_columns(spark, run.warehouse)


def lookup_people(spark: SparkSession, sf_dir: str, keys: Sequence[str] = ("nm0000042",)) -> DataFrame:
    """Stored person rows whose id equals one of ``keys`` (all rows if empty)."""
    from reelkeep.operators.lookup import lookup_by_key
    people = _load(spark, sf_dir, ["name_basics"]).table("name_basics")
    return lookup_by_key(people, "nconst", keys)


# Foreign-key filters over raw feed rows --------------------------------------


def _semi(df: DataFrame, fks: Sequence[ForeignKey], parents: dict[str, DataFrame]) -> DataFrame:
    checked = reference_hits(df, fks, parents)
    ok = F.aggregate("_fk_hits", F.lit(True), lambda a, x: a & x)
    return checked.where(ok).drop("_fk_hits")


def fk_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rating feed rows whose raw title id is a loaded title."""
    run = _load(spark, sf_dir, ["title_basics"])
    titles = run.table("title_basics").select("tconst")
    feed = Feeds(spark, sf_dir)["rating_feed"]
    return feed.join(titles, "tconst", "left_semi").select(*feed.columns)


def fk_filter_composite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alternative-title type items whose (title id, ordering) is a loaded aka."""
    run = _load(spark, sf_dir, ["akas"])
    items = catalog.aka_types_candidates(Feeds(spark, sf_dir)).select(
        "line_no", F.col("item_no").alias("pos"), "titleid", "ordering", "type")
    akas = run.table("akas").select("titleid", "ordering")
    kept = items.join(akas, (items.titleid == akas.titleid) & (items.ordering == akas.ordering), "left_semi")
    return kept.select("line_no", "pos", "titleid", F.col("ordering").cast("int").alias("ordering"), "type")


def fk_filter_multi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credit feed rows whose raw title and person ids are both loaded."""
    run = _load(spark, sf_dir, ["title_basics", "name_basics"])
    feed = Feeds(spark, sf_dir)["principal_feed"]
    return (feed.join(run.table("title_basics").select("tconst"), "tconst", "left_semi")
            .join(run.table("name_basics").select("nconst"), "nconst", "left_semi")
            .select(*feed.columns))


def fk_filter_nullable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Episode feed rows whose episode is a loaded title and whose cleaned
    series id is null or a loaded title."""
    run = _load(spark, sf_dir, ["title_basics"])
    feed = Feeds(spark, sf_dir)["episode_feed"]
    from reelkeep.functions.text import clean
    df = feed.withColumn("_parent", clean("parentTconst"))
    fks = [ForeignKey(("tconst",), "title_basics", ("tconst",)),
           ForeignKey(("_parent",), "title_basics", ("tconst",), nullable=True)]
    return _semi(df, fks, {"title_basics": run.table("title_basics")}).select(*feed.columns)


# Column jobs -------------------------------------------------------------------


def clean_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return columns.clean_feed(Feeds(spark, sf_dir)["title_feed"], "title_feed")


def cast_int(spark: SparkSession, sf_dir: str) -> DataFrame:
    return columns.title_integers(Feeds(spark, sf_dir)["title_feed"])


def cast_decimal(spark: SparkSession, sf_dir: str) -> DataFrame:
    return columns.rating_decimals(Feeds(spark, sf_dir)["rating_feed"])


def cast_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    feeds = Feeds(spark, sf_dir)
    return columns.feed_flags(feeds["title_feed"], feeds["aka_feed"])


def fill_required(spark: SparkSession, sf_dir: str) -> DataFrame:
    return columns.rating_defaults(Feeds(spark, sf_dir)["rating_feed"])


def explode_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    return columns.explode_items(Feeds(spark, sf_dir)["name_feed"], "primaryProfession")


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("annotations", "TABLES", "read_table")]
