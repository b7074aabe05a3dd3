"""Views of the loaded catalogue for readers: filmographies, a guide to series,
one page per title, and how far people stand from each other by shared titles.

Every function takes a mapping from table name to DataFrame, such as a
``Catalogue`` or the tables of a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.text import NULL_MARKER
from reelkeep.session import new_folder

Tables = Mapping[str, DataFrame]


def filmographies(tables: Tables) -> DataFrame:
    """One row per person and title that credits or crew lists link, with the
    distinct roles, whether the person is known for the title, and its rating.

    All sources of a pair meet in one aggregation.  Roles are a set, so a pair
    credited many times is one row per task before the shuffle."""
    def pairs(name: str, role: Column, known_for: bool = False) -> DataFrame:
        return tables[name].select("nconst", "tconst", role.alias("role"), F.lit(known_for).alias("known_for"))

    linked = (pairs("principals", F.col("category"))
              .unionByName(pairs("crew_directors", F.lit("director")))
              .unionByName(pairs("crew_writers", F.lit("writer")))
              .unionByName(pairs("name_known_for", F.lit(None).cast("string"), known_for=True)))
    films = linked.groupBy("nconst", "tconst").agg(
        F.array_sort(F.collect_set("role")).alias("roles"), F.bool_or("known_for").alias("known_for")
    ).where(F.size("roles") > 0)
    return (films.join(tables["title_basics"].select("tconst", "primarytitle", "startyear"), "tconst")
            .join(tables["name_basics"].select("nconst", "primaryname"), "nconst")
            .join(tables["ratings"], "tconst", "left")
            .select("nconst", "tconst", "primaryname", "primarytitle", "startyear", "roles", "known_for",
                    "averagerating", "numvotes"))


def series_guide(tables: Tables) -> DataFrame:
    """Per series and season: episodes, how many are rated, their votes, the mean
    rating weighted by votes, and the best episode.

    The best one has the highest rating, then the most votes, then the lowest id.
    With the numbers negated that is one minimum, which tasks take before the
    shuffle; no season is gathered or sorted."""
    rated = tables["ratings"].where(F.col("numvotes") > 0)
    episodes = tables["episodes"].select("tconst", "parenttconst", "seasonnumber").join(rated, "tconst", "left")
    place = F.when(F.col("numvotes").isNotNull(), F.struct(-F.col("averagerating"), -F.col("numvotes"), "tconst"))
    seasons = episodes.groupBy("parenttconst", "seasonnumber").agg(
        F.count(F.lit(1)).alias("episodes"), F.count("numvotes").alias("rated"),
        F.coalesce(F.sum("numvotes"), F.lit(0)).alias("votes"),
        F.sum(F.col("averagerating") * F.col("numvotes")).alias("_points"),
        F.min(place)["tconst"].alias("best_tconst"))
    series = tables["title_basics"].select(F.col("tconst").alias("parenttconst"), F.col("primarytitle").alias("series_title"))
    return seasons.join(series, "parenttconst").select(
        "parenttconst", "seasonnumber", "series_title", "episodes", "rated", "votes",
        (F.col("_points").cast("double") / F.when(F.col("votes") > 0, F.col("votes"))).alias("rating"), "best_tconst")


def _people_of(tables: Tables, crew: str, name: str) -> DataFrame:
    people = tables[crew].join(tables["name_basics"].select("nconst", "primaryname"), "nconst")
    return people.groupBy("tconst").agg(F.array_sort(F.collect_list(F.struct("nconst", "primaryname"))).alias(name))


def title_pages(tables: Tables) -> DataFrame:
    """One complete record per title: its names, genres, directors, writers, series,
    number of credits and rating.  Lists are in code-point order, never null.

    Each table is reduced to one row per title before it joins the titles."""
    titles = tables["title_basics"].select("tconst", "titletype", "primarytitle", "originaltitle", "startyear")
    akas = tables["akas"].groupBy(F.col("titleid").alias("tconst")).agg(F.collect_set("title").alias("_akas"))
    genres = tables["basics_genres"].groupBy("tconst").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    credits = tables["principals"].groupBy("tconst").agg(F.count(F.lit(1)).alias("credits"))
    series = tables["episodes"].select("tconst", "parenttconst").join(
        titles.select(F.col("tconst").alias("parenttconst"), F.col("primarytitle").alias("series_title")), "parenttconst"
    ).drop("parenttconst")
    pages = titles
    for part in (akas, genres, _people_of(tables, "crew_directors", "directors"),
                 _people_of(tables, "crew_writers", "writers"), series, credits, tables["ratings"]):
        pages = pages.join(part, "tconst", "left")
    names = F.array_union(F.array("primarytitle", "originaltitle"), F.coalesce("_akas", F.array().cast("array<string>")))

    def listed(name: str) -> Column:
        return F.coalesce(F.col(name), F.array().cast(pages.schema[name].dataType)).alias(name)

    return pages.select(
        "tconst", "titletype", "primarytitle", "startyear",
        F.array_sort(F.array_remove(names, NULL_MARKER)).alias("names"), listed("genres"), listed("directors"),
        listed("writers"), "series_title", F.coalesce("credits", F.lit(0)).alias("credits"), "averagerating", "numvotes")


def collaboration_distance(credits: DataFrame, start: str) -> DataFrame:
    """How many shared titles separate every credited person from ``start``.

    ``credits`` holds (nconst, tconst) pairs.  Returns a row per person: distance
    (0 for ``start``, null if no chain leads there) and the title and person that
    lead one step back, the lowest ids of several.

    The search goes from people to their titles and from there to new people,
    one step at a time.  A title is opened once, by the people who reach it first,
    and keeps only the lowest of them; so no pair of people on one title is ever
    listed, however many it credits.  Each step is stored."""
    spark = credits.sparkSession
    folder = new_folder(spark, "collaboration")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pairs = stored(credits.select("nconst", "tconst").distinct(), "pairs")
    null = F.lit(None).cast("string")
    reached = stored(pairs.where(F.col("nconst") == start).select("nconst").distinct().select(
        "nconst", F.lit(0).alias("distance"), null.alias("via_tconst"), null.alias("via_nconst")), "people-0")
    opened, frontier, step = None, reached, 0
    while not frontier.isEmpty():
        step += 1
        titles = pairs.join(frontier.select("nconst"), "nconst").groupBy("tconst").agg(F.min("nconst").alias("via_nconst"))
        if opened is not None:
            titles = titles.join(opened.select("tconst"), "tconst", "left_anti")
        titles = stored(titles, f"titles-{step}")
        frontier = stored(
            pairs.join(titles, "tconst").join(reached.select("nconst"), "nconst", "left_anti")
            .groupBy("nconst").agg(F.min(F.struct("tconst", "via_nconst")).alias("via"))
            .select("nconst", F.lit(step).alias("distance"), F.col("via.tconst").alias("via_tconst"), "via.via_nconst"),
            f"people-{step}")
        opened = spark.read.schema(titles.schema).parquet(*[f"{folder}/titles-{n}" for n in range(1, step + 1)])
        reached = spark.read.schema(frontier.schema).parquet(*[f"{folder}/people-{n}" for n in range(step + 1)])
    return pairs.select("nconst").distinct().join(reached, "nconst", "left")
