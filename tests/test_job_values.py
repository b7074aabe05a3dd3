"""What the catalogue jobs return, value for value, on one made-up folder of feeds."""

from decimal import Decimal

import pytest

from reelkeep.plans import catalog_jobs as J
from reelkeep.plans.snapshot_jobs import snapshot_full
from reelkeep.specs import FEED_COLUMNS
from tests.test_catalog import _feeds, _rows

MADE_UP = {
    "title_feed": [(1, "t1", "tvSeries", "Show", "Show", "0", "1990", None, None, "Drama, Crime"),
                   (2, "t2", "tvEpisode", "One", "One", "0"), (3, "t3", "tvEpisode", "Two", "Two", "1")],
    "name_feed": [(1, "n1", "Ann", "1950", None, "actor, writer,actor,,\\N", "t1"), (2, "n2", None, None, None, "\\N"),
                  (3, "n3", " Cy ", None, "x", "editor")],
    "aka_feed": [(1, "t1", "1", " Serie ", "DE", "de", "imdbDisplay, dvd", "long,\\N", "1"),
                 (2, "t1", "1", "again", None, None, "tv", None, "0"), (3, "t1", "2", "\\N", "\\N", None, "\\N", "short", "true"),
                 (4, "t9", "1", "gone", None, None, "dvd", "short"), (5, "t1", "x", "bad", None, None, "dvd", "short")],
    "crew_feed": [(1, "t1", "n1,n3,n9", "n2"), (2, "t2", "\\N", "n1,n1"), (3, "t9", "n1", "n1")],
    "episode_feed": [(1, "t2", " t1 ", "1", "4"), (2, "t3", "\\N", "1", "1"), (3, "t3", "t9", "1", "1"), (4, "t3", "t1", None, "x"),
                     (5, "t9", "t1", "1", "1")],
    "principal_feed": [(1, "t1", "1", "n1", "actor"), (2, "t1", "2", "n9", "actor"), (3, "t9", "1", "n1", "actor"),
                       (4, "t2", "1", "n3", None, "cut", "[]")],
    "rating_feed": [(1, "t1", "7.25", "1_000"), (2, "t2", "\\N", "\\N"), (3, "t3", "99.95", "99999999999"), (4, "t9", "7e0", "x")],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feeds"))
    for name, df in _feeds(spark, **MADE_UP).items():
        assert name in FEED_COLUMNS
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def ordered(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_required_fields_get_their_defaults(spark, folder):
    assert ordered(J.fill_required(spark, folder)) == [
        (1, "t1", Decimal("7.3"), 1000), (2, "t2", Decimal("0.0"), 0), (3, "t3", None, None), (4, "t9", Decimal("7.0"), 0)]


def test_lookup_returns_the_wanted_people(spark, folder):
    assert ordered(J.lookup_people(spark, folder, ["n3", "n3", "n9", " n1"])) == [("n3", "Cy", None, None)]
    assert len(ordered(J.lookup_people(spark, folder, []))) == 3


def test_reference_filters(spark, folder):
    assert ordered(J.fk_filter_composite(spark, folder)) == [
        (1, 1, "t1", 1, "imdbDisplay"), (1, 2, "t1", 1, "dvd"), (2, 1, "t1", 1, "tv")]
    assert _rows(J.fk_filter_multi(spark, folder), "line_no") == [(1,), (4,)]
    # A missing series passes, an unknown one does not.
    assert _rows(J.fk_filter_nullable(spark, folder), "line_no") == [(1,), (2,), (4,)]


def test_tables_from_lists(spark, folder):
    assert ordered(J.load_name_professions(spark, folder)) == [
        ("n1", "\\N"), ("n1", "actor"), ("n1", "writer"), ("n3", "editor")]
    assert ordered(J.load_aka_types(spark, folder)) == [("t1", 1, "dvd"), ("t1", 1, "imdbDisplay"), ("t1", 1, "tv")]
    assert ordered(J.load_aka_attributes(spark, folder)) == [("t1", 1, "\\N"), ("t1", 1, "long"), ("t1", 2, "short")]
    assert ordered(J.load_crew_directors(spark, folder)) == [("t1", "n1"), ("t1", "n3")]
    assert ordered(J.load_crew_writers(spark, folder)) == [("t1", "n2"), ("t2", "n1")]


def test_tables_from_lines(spark, folder):
    assert ordered(J.load_akas(spark, folder)) == [("t1", 1, "Serie", "DE", True), ("t1", 2, "\\N", None, False)]
    assert ordered(J.load_episodes(spark, folder)) == [("t2", "t1", 1, 4), ("t3", "t1", None, None)]
    assert ordered(J.load_principals(spark, folder)) == [("t1", 1, "n1", "actor", None, None), ("t2", 1, "n3", "\\N", "cut", "[]")]


def test_health_counts_and_full_copy(spark, folder):
    assert J.table_counts(spark, folder).first().asDict() == {
        "cnt_title_basics": 3, "cnt_ratings": 2, "cnt_basics_genres": 2}
    copy = snapshot_full(spark, folder, "2026-03-04T05:06:07Z")
    assert copy.columns and 3 in tuple(copy.first())


def test_missing_parents_are_listed(spark, folder):
    found = {tuple(r) for r in J.orphan_report(spark, folder).collect()}
    assert {("aka_types", "titleid/ordering", "t9/1", 1), ("aka_types", "titleid/ordering", "t1/", 1),
            ("episodes", "parenttconst", "t9", 1), ("principals", "nconst", "n9", 1)} <= found
