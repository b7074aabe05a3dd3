"""Declarative description of the raw feeds and the 13 catalogue tables.

Spark's Parquet tables hold neither keys nor NOT NULL / length rules, so these
specs carry them and the operators in ``reelkeep.operators`` enforce them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType, DecimalType, IntegerType, LongType, ShortType, StringType, StructField, StructType,
)

# The seven raw feeds: every field is text; line_no is the file order.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "title_feed": ("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                   "startYear", "endYear", "runtimeMinutes", "genres"),
    "name_feed": ("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"),
    "aka_feed": ("titleId", "ordering", "title", "region", "language", "types", "attributes", "isOriginalTitle"),
    "crew_feed": ("tconst", "directors", "writers"),
    "episode_feed": ("tconst", "parentTconst", "seasonNumber", "episodeNumber"),
    "principal_feed": ("tconst", "ordering", "nconst", "category", "job", "characters"),
    "rating_feed": ("tconst", "averageRating", "numVotes"),
}

# The raw key of each feed (untrimmed text).
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "title_feed": ("tconst",),
    "name_feed": ("nconst",),
    "aka_feed": ("titleId", "ordering"),
    "crew_feed": ("tconst",),
    "episode_feed": ("tconst",),
    "principal_feed": ("tconst", "ordering"),
    "rating_feed": ("tconst",),
}


def feed_schema(feed: str) -> StructType:
    """The declared text schema of a feed."""
    return StructType([StructField("line_no", LongType(), False)]
                      + [StructField(c, StringType(), True) for c in FEED_COLUMNS[feed]])


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of the child must be a key of ``parent``.

    With ``nullable`` a null reference passes the check (and any NOT NULL rule
    on it is judged afterwards)."""
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    nullable: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    feed: str
    schema: StructType
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    level: int = 0
    from_list: bool = False
    # Maximum length (characters) of bounded text columns, as enforced by loads.
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in cols])


S, I, H, B = StringType(), IntegerType(), ShortType(), BooleanType()
RATING = DecimalType(3, 1)

_TITLE = ForeignKey(("tconst",), "title_basics", ("tconst",))
_NAME = ForeignKey(("nconst",), "name_basics", ("nconst",))
_AKA = ForeignKey(("titleid", "ordering"), "akas", ("titleid", "ordering"))

TABLES: dict[str, TableSpec] = {t.name: t for t in [
    TableSpec("title_basics", "title_feed",
              _schema(("tconst", S, False), ("titletype", S, False), ("primarytitle", S, False),
                      ("originaltitle", S, False), ("isadult", B, False), ("startyear", H, True),
                      ("endyear", H, True), ("runtimeminutes", I, True)),
              ("tconst",), (), 0, False,
              {"tconst": 20, "titletype": 64}),
    TableSpec("name_basics", "name_feed",
              _schema(("nconst", S, False), ("primaryname", S, False), ("birthyear", H, True),
                      ("deathyear", H, True)),
              ("nconst",), (), 0, False, {"nconst": 20, "primaryname": 512}),
    TableSpec("basics_genres", "title_feed",
              _schema(("tconst", S, False), ("primarytitle", S, False), ("genre", S, False)),
              ("tconst", "genre"), (_TITLE,), 1, True,
              {"tconst": 20, "genre": 64}),
    TableSpec("name_professions", "name_feed",
              _schema(("nconst", S, False), ("profession", S, False)),
              ("nconst", "profession"), (_NAME,), 1, True, {"nconst": 20, "profession": 64}),
    TableSpec("name_known_for", "name_feed",
              _schema(("nconst", S, False), ("tconst", S, False)),
              ("nconst", "tconst"), (_NAME, _TITLE), 1, True, {"nconst": 20, "tconst": 20}),
    TableSpec("akas", "aka_feed",
              _schema(("titleid", S, False), ("ordering", I, False), ("title", S, False),
                      ("region", S, True), ("isoriginaltitle", B, False)),
              ("titleid", "ordering"), (ForeignKey(("titleid",), "title_basics", ("tconst",)),), 1, False,
              {"titleid": 20, "region": 64}),
    TableSpec("crew_directors", "crew_feed",
              _schema(("tconst", S, False), ("nconst", S, False)),
              ("tconst", "nconst"), (_TITLE, _NAME), 1, True, {"tconst": 20, "nconst": 20}),
    TableSpec("crew_writers", "crew_feed",
              _schema(("tconst", S, False), ("nconst", S, False)),
              ("tconst", "nconst"), (_TITLE, _NAME), 1, True, {"tconst": 20, "nconst": 20}),
    TableSpec("episodes", "episode_feed",
              _schema(("tconst", S, False), ("parenttconst", S, False), ("seasonnumber", I, True),
                      ("episodenumber", I, True)),
              ("tconst",),
              (_TITLE, ForeignKey(("parenttconst",), "title_basics", ("tconst",), nullable=True)), 1, False,
              {"tconst": 20, "parenttconst": 20}),
    TableSpec("principals", "principal_feed",
              _schema(("tconst", S, False), ("ordering", I, False), ("nconst", S, False),
                      ("category", S, False), ("job", S, True), ("characters", S, True)),
              ("tconst", "ordering"), (_TITLE, _NAME), 1, False,
              {"tconst": 20, "nconst": 20, "category": 64, "job": 512}),
    TableSpec("ratings", "rating_feed",
              _schema(("tconst", S, False), ("averagerating", RATING, False), ("numvotes", I, False)),
              ("tconst",), (_TITLE,), 1, False, {"tconst": 20}),
    TableSpec("aka_types", "aka_feed",
              _schema(("titleid", S, False), ("ordering", I, False), ("type", S, False)),
              ("titleid", "ordering", "type"), (_AKA,), 2, True, {"titleid": 20}),
    TableSpec("aka_attributes", "aka_feed",
              _schema(("titleid", S, False), ("ordering", I, False), ("attribute", S, False)),
              ("titleid", "ordering", "attribute"), (_AKA,), 2, True, {"titleid": 20}),
]}

# Load order: parents before children.
LOAD_ORDER: tuple[str, ...] = (
    "title_basics", "name_basics",
    "basics_genres", "name_professions", "name_known_for", "akas", "crew_directors",
    "crew_writers", "episodes", "principals", "ratings",
    "aka_types", "aka_attributes",
)

# Text columns that the schema migration widens to unbounded text, with the
# length limit (characters) they were first declared with.
WIDENED_COLUMNS: dict[tuple[str, str], int] = {
    ("title_basics", "primarytitle"): 1024,
    ("title_basics", "originaltitle"): 1024,
    ("basics_genres", "primarytitle"): 1024,
    ("akas", "title"): 1024,
    ("aka_types", "type"): 64,
    ("aka_attributes", "attribute"): 256,
}


def ancestors(table: str) -> list[str]:
    """All tables ``table`` depends on, parents first."""
    seen: list[str] = []

    def visit(name: str) -> None:
        for fk in TABLES[name].foreign_keys:
            if fk.parent not in seen:
                visit(fk.parent)
                seen.append(fk.parent)

    visit(table)
    return seen


# Person records in write requests, and the stored person table.
PERSON_SCHEMA = _schema(("nconst", S, False), ("primaryname", S, False),
                        ("birthyear", H, True), ("deathyear", H, True))
