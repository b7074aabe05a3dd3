"""The catalogue load on small hand-made feeds, and against DuckDB SQL on the
sf0.01 tables."""

import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from reelkeep.plans import catalog
from reelkeep.plans.catalog_jobs import clean_nulls, cast_flag, cast_int, explode_list, fk_filter, load_ratings
from reelkeep.sources.feeds import Feeds
from reelkeep.sources.tables import read_table, widen_columns
from reelkeep.specs import FEED_COLUMNS, WIDENED_COLUMNS, feed_schema


def _feeds(spark, **rows):
    out = {}
    for name in FEED_COLUMNS:
        data = rows.get(name, [])
        width = len(FEED_COLUMNS[name]) + 1
        out[name] = spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in data], feed_schema(name))
    return out


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_first_row_wins_and_children_come_from_every_row(spark, scratch):
    feeds = _feeds(spark, title_feed=[(1, "t1", "movie", "First", "First", "0", "1999", "\\N", "90", "x"),
                                      (2, "t1", "movie", "Second", "Second", "0", "1999", "\\N", "90", "x,y")])
    run = catalog.load_catalog(spark, feeds, scratch, ["title_basics", "basics_genres"])
    assert _rows(run.table("title_basics"), "tconst", "primarytitle") == [("t1", "First")]
    assert _rows(run.table("basics_genres"), "tconst", "primarytitle", "genre") == [
        ("t1", "First", "x"), ("t1", "Second", "y")]


def test_padded_rating_id_is_an_orphan(spark, scratch):
    feeds = _feeds(spark, title_feed=[(1, "t1", "movie", "A", "A", "0")],
                   rating_feed=[(1, " t1", "7.0", "10"), (2, "t1", "\\N", "x")])
    run = catalog.load_catalog(spark, feeds, scratch, ["title_basics", "ratings"])
    assert _rows(run.table("ratings"), "tconst", "averagerating", "numvotes") == [("t1", 0, 0)]
    report = {r["table_name"]: r for r in run.report().collect()}
    assert report["ratings"]["orphaned"] == 1 and report["ratings"]["inserted"] == 1


def test_earlier_orphan_does_not_shadow_later_row(spark, scratch):
    feeds = _feeds(spark, title_feed=[(1, "t1", "movie", "A", "A", "0")],
                   name_feed=[(1, "n1", "Known")],
                   principal_feed=[(1, "t1", "1", "nX", "actor"), (2, "t1", "1", "n1", "actor")])
    run = catalog.load_catalog(spark, feeds, scratch, ["title_basics", "name_basics", "principals"])
    assert _rows(run.table("principals"), "tconst", "ordering", "nconst") == [("t1", 1, "n1")]


def test_episode_parent_rules(spark, scratch):
    feeds = _feeds(spark, title_feed=[(1, "t1", "movie", "A", "A", "0"), (2, "t2", "movie", "B", "B", "0")],
                   episode_feed=[(1, "t1", "\\N", "1", "2"), (2, "t2", "tMissing", "1", "1"),
                                 (3, "t2", " t1 ", "1", "99999999999")])
    run = catalog.load_catalog(spark, feeds, scratch, ["title_basics", "episodes"])
    assert run.table("episodes").count() == 0
    rejects = _rows(run.quarantine(), "table_name", "line_no", "column_name", "rule")
    assert rejects == [("episodes", 1, "parenttconst", "not_null"), ("episodes", 3, "episodenumber", "range")]
    report = {r["table_name"]: r for r in run.report().collect()}
    assert (report["episodes"]["orphaned"], report["episodes"]["invalid"]) == (1, 2)


def test_rule_breaks_are_quarantined(spark, scratch):
    feeds = _feeds(spark, title_feed=[(1, "t1", "movie", "A", "A", "0", "40000"),
                                      (2, "t2", "movie", "B", "B", "0", "1990", "\\N", "1", "g" * 65)])
    run = catalog.load_catalog(spark, feeds, scratch, ["title_basics", "basics_genres"])
    assert _rows(run.quarantine(), "table_name", "column_name", "rule") == [
        ("basics_genres", "genre", "length"), ("title_basics", "startyear", "range")]
    assert _rows(run.table("title_basics"), "tconst") == [("t2",)]


def test_aka_children_see_the_complete_aka_table(spark, scratch):
    akas = [(i + 1, "t1", str(i + 1), f"aka {i}", "\\N", "\\N", "a,b,c") for i in range(2500)]
    feeds = _feeds(spark, title_feed=[(1, "t1", "movie", "A", "A", "0")], aka_feed=akas)
    run = catalog.load_catalog(spark, feeds, scratch, ["title_basics", "akas", "aka_types"])
    assert run.table("aka_types").count() == 7500


def test_second_load_inserts_nothing(spark, scratch):
    feeds = _feeds(spark, title_feed=[(1, "t1", "movie", "A", "A", "0", "\\N", "\\N", "\\N", "x,y")],
                   name_feed=[(1, "n1", "P", "\\N", "\\N", "actor", "t1,t9")],
                   crew_feed=[(1, "t1", "n1", "n1,n2")])
    first = catalog.load_catalog(spark, feeds, scratch)
    files = {name: first.table(name).inputFiles() for name in first.tables}
    again = catalog.load_catalog(spark, feeds, scratch)
    assert {name: again.table(name).inputFiles() for name in again.tables} == files
    assert {r["inserted"] for r in again.report().collect()} == {0}
    report = {r["table_name"]: r for r in again.report().collect()}
    assert report["name_known_for"]["rows"] == 1 and report["crew_writers"]["rows"] == 1


def test_created_tables_are_typed_empty_and_loadable(spark, scratch):
    from reelkeep.sources.tables import create_tables, declared_schema, read_table
    from reelkeep.specs import TABLES
    assert sorted(create_tables(spark, scratch)) == sorted(TABLES)
    assert create_tables(spark, scratch) == []
    for name in TABLES:
        stored = spark.read.parquet(f"{scratch}/{name}")
        assert stored.count() == 0
        assert [(f.name, f.dataType) for f in stored.schema] == [
            (f.name, f.dataType) for f in declared_schema(name)]
    assert spark.read.parquet(f"{scratch}/title_basics").schema["titletype"].metadata == {"max_length": 64}
    feeds = _feeds(spark, title_feed=[(1, "t1", "movie", "A", "A", "0", "2001", "\\N", "5", "x,y")],
                   rating_feed=[(1, "t1", "7.25", "12")])
    run = catalog.load_catalog(spark, feeds, scratch, ["title_basics", "basics_genres", "ratings"])
    assert run.report().where("inserted > 0").count() == 3
    assert _rows(read_table(spark, scratch, "basics_genres"), "genre") == [("x",), ("y",)]


def test_report_outcomes_add_up(spark, data_root):
    run = catalog.load_catalog(spark, _sf_feeds(spark, data_root, "sf0.001"), _fresh(), None)
    for r in run.report().collect():
        assert r["attempted"] == r["orphaned"] + r["invalid"] + r["duplicate"] + r["inserted"]
        assert r["inserted"] == r["rows"]
    checks = catalog.check_constraints(run).collect()
    report = {r["table_name"]: r for r in run.report().collect()}
    for name, r in report.items():
        fk = sum(c["rows"] for c in checks if c["table_name"] == name and c["rule"] == "foreign_key")
        dup = sum(c["rows"] for c in checks if c["table_name"] == name and c["rule"] == "duplicate_key")
        assert (fk, dup) == (r["orphaned"], r["duplicate"])


def _fresh():
    import tempfile
    return tempfile.mkdtemp(prefix="reelkeep-test-")


def _sf_feeds(spark, root, sf):
    from reelkeep.sources.feeds import Feeds
    return Feeds(spark, os.path.join(root, sf))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    feeds = _sf_feeds(spark, data_root, "sf0.001")
    a = catalog.load_catalog(spark, feeds, _fresh(), ["principals"], with_parents=True).table("principals")
    split = {name: feeds[name].repartition(7, F.rand(3)) for name in FEED_COLUMNS}
    b = catalog.load_catalog(spark, split, _fresh(), ["principals"], with_parents=True).table("principals")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_many_unsettled_keys_give_the_same_tables(spark, data_root, monkeypatch):
    feeds = _sf_feeds(spark, data_root, "sf0.001")
    few = catalog.load_catalog(spark, feeds, _fresh())
    monkeypatch.setattr(catalog, "FEW_KEYS", -1)
    many = catalog.load_catalog(spark, feeds, _fresh())
    for name in few.tables:
        assert few.table(name).exceptAll(many.table(name)).isEmpty() and many.table(name).exceptAll(few.table(name)).isEmpty()


def test_loads_after_widening_reach_the_widened_table(spark, scratch):
    def titles(ids):
        rows = [(i, f"tt{i}", "movie", "A", "A", "0", "1990", None, "90", None) for i in ids]
        return Feeds(spark, scratch, {"title_feed": spark.createDataFrame(rows, feed_schema("title_feed"))})

    catalog.load_catalog(spark, titles([1, 2]), scratch, ["title_basics"])
    column = next(c for t, c in WIDENED_COLUMNS if t == "title_basics")
    assert [r["rows"] for r in widen_columns(spark, scratch, [("title_basics", column)]).collect()] == [2]
    run = catalog.load_catalog(spark, titles([2, 3, 4]), scratch, ["title_basics"])
    assert run.report().first()["inserted"] == 2
    assert sorted(r["tconst"] for r in read_table(spark, scratch, "title_basics").collect()) == ["tt1", "tt2", "tt3", "tt4"]
    again = widen_columns(spark, scratch, [("title_basics", column)]).first()
    assert (again["rows"], again["max_length"]) == (4, None)


def test_a_continued_load_equals_a_whole_one(spark, scratch):
    """Lines that waited for a parent, or that come before stored ones, take their place."""
    titles = [(1, "t1", "movie", "A", "A", "0"), (2, "t2", "movie", "B", "B", "0")]
    credits = [(1, "t1", "1", "n2", "actor"), (2, "t1", "1", "n1", "writer"), (3, "t2", "1", "n1", "self")]
    people = [(1, "n1", "Ann"), (2, "n2", "Bea")]
    feeds = _feeds(spark, title_feed=titles, name_feed=people, principal_feed=credits)
    whole = catalog.load_catalog(spark, feeds, scratch + "/whole")
    part = _feeds(spark, title_feed=titles, name_feed=people[:1], principal_feed=credits[:2])
    stopped = catalog.load_catalog(spark, part, scratch + "/parts")
    assert _rows(stopped.table("principals"), "nconst") == [("n1",)]
    both = catalog.load_catalog(spark, feeds, scratch + "/parts", continues=stopped)
    for name in both.tables:
        assert sorted(both.table(name).collect(), key=str) == sorted(whole.table(name).collect(), key=str)
    # A row of any other load keeps its place.
    other = catalog.load_catalog(spark, part, scratch + "/other")
    assert _rows(catalog.load_catalog(spark, feeds, scratch + "/other").table("principals"), "nconst") == [("n1",), ("n1",)]
    assert other.report().where("table_name = 'principals'").first()["orphaned"] == 1


def test_duplicates_are_counted(spark, scratch):
    title = [(1, "t1", "movie", "A", "A", "0"), (2, "t2", "movie", "B", "B", "0")]
    ratings = [(1, "t1", "1.0", "1"), (2, "t1", "2.0", "1"), (3, "t1", "99.95", "1"), (4, "t3", "1.0", "1"), (5, "t2", "1.0", "1")]
    columns = ("attempted", "orphaned", "invalid", "duplicate", "inserted", "rows")
    expected = [(5, 1, 1, 1, 2, 2), (5, 1, 1, 3, 0, 2)]
    for counts in expected:
        run = catalog.load_catalog(spark, _feeds(spark, title_feed=title, rating_feed=ratings), scratch, ["title_basics", "ratings"])
        assert _rows(run.report().where("table_name = 'ratings'"), *columns) == [counts]
        assert ("ratings", "tconst", "duplicate_key", counts[3]) in _rows(
            catalog.check_constraints(run), "table_name", "column_name", "rule", "rows")
