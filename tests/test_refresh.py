"""Replacing, strictly loading and auditing the catalogue, on made-up feeds."""

import pytest

from reelkeep.plans import catalog, refresh, strict
from reelkeep.sources.tables import read_table, table_exists
from reelkeep.specs import LOAD_ORDER
from tests.test_catalog import _feeds, _rows

OLD = {"title_feed": [(1, "t1", "movie", "A", "A", "0", "1990", None, None, "x,y"), (2, "t2", "movie", "B", "B", "0"),
                      (3, "t3", "movie", "C", "C", "0")],
       "name_feed": [(1, "n1", "Ann")],
       "crew_feed": [(1, "t1", "n1"), (2, "t3", "n1")],
       "rating_feed": [(1, "t1", "7.0", "5"), (2, "t2", None, None)]}
# t1 has another year, t3 is gone and takes its director along, n1 is unchanged, t4 is new.
NEW = {"title_feed": [(1, "t1", "movie", "A", "A", "0", "1991", None, None, "y,z"), (2, "t2", "movie", "B", "B", "0"),
                      (3, "t4", "movie", "D", "D", "0")],
       "name_feed": [(7, "n1", "Ann")],
       "crew_feed": [(1, "t1", "n1"), (2, "t3", "n1")],
       "rating_feed": [(1, "t1", "7.0", "5"), (2, "t2", "1.0", None)]}


def _report(df):
    return {r.table_name: (r.inserted, r.updated, r.deleted, r.unchanged) for r in df.collect()}


def test_refresh_replaces_all_tables_together(spark, scratch):
    root = scratch + "/catalogue"
    first = _report(refresh.refresh_catalog(spark, _feeds(spark, **OLD), root))
    assert first["title_basics"] == (3, 0, 0, 0)
    reader = refresh.Catalogue(spark, root)
    second = _report(refresh.refresh_catalog(spark, _feeds(spark, **NEW), root))
    assert second["title_basics"] == (1, 1, 1, 1)
    assert second["name_basics"] == (0, 0, 0, 1)
    assert second["basics_genres"] == (1, 0, 1, 1)
    assert second["crew_directors"] == (0, 0, 1, 1)
    assert second["ratings"] == (0, 1, 0, 1)
    assert set(second) == set(LOAD_ORDER)
    # Whoever opened the catalogue before still sees one whole version.
    assert _rows(reader["title_basics"], "tconst") == [("t1",), ("t2",), ("t3",)]
    assert _rows(reader["crew_directors"], "tconst") == [("t1",), ("t3",)]
    alone = catalog.load_catalog(spark, _feeds(spark, **NEW), scratch + "/alone")
    now = refresh.Catalogue(spark, root)
    for name in LOAD_ORDER:
        assert sorted(now[name].collect(), key=str) == sorted(alone.table(name).collect(), key=str)


def test_failed_refresh_keeps_the_current_version(spark, scratch, monkeypatch):
    root = scratch + "/catalogue"
    refresh.refresh_catalog(spark, _feeds(spark, **OLD), root)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "refresh_report", stop)
    with pytest.raises(RuntimeError):
        refresh.refresh_catalog(spark, _feeds(spark, **NEW), root)
    monkeypatch.undo()
    assert refresh.Catalogue(spark, root).version == 1
    assert _report(refresh.refresh_catalog(spark, _feeds(spark, **NEW), root))["title_basics"] == (1, 1, 1, 1)
    assert refresh.Catalogue(spark, root).version == 3
    with pytest.raises(Exception):  # the marker of a version is made once
        refresh.publish(spark, root, 3)


def test_strict_load_names_the_first_offender_and_writes_nothing(spark, scratch):
    feeds = _feeds(spark, title_feed=[(1, "t1", "movie", "A", "A", "0", None, None, None, "ok"),
                                      (2, "t2", "movie", "B", "B", "0", None, None, None, "a," + "g" * 65 + "," + "h" * 65),
                                      (9, "t1", "movie", "A", "A", "0", None, None, None, "i" * 65)],
                   rating_feed=[(1, "gone", "99.95", "1"), (2, "t1", "7.0", "2"), (3, "t1", "8.0", "2")])
    parents = {"title_basics": catalog.load_catalog(spark, feeds, scratch + "/usual", ["title_basics"]).table("title_basics")}
    with pytest.raises(strict.RuleBroken, match="basics_genres: line 2, item 2 breaks genre length") as error:
        strict.strict_load(spark, "basics_genres", feeds, parents, scratch + "/strict")
    assert (error.value.table, error.value.line_no, error.value.item_no) == ("basics_genres", 2, 2)
    assert not table_exists(spark, scratch + "/strict", "basics_genres")
    # An orphan that breaks a rule and a repeated key fail nothing.
    strict.strict_load(spark, "ratings", feeds, parents, scratch + "/strict")
    assert [tuple(map(str, r)) for r in read_table(spark, scratch + "/strict", "ratings").collect()] == [("t1", "7.0", "2")]


def test_quarantine_summary_counts_each_run(spark, scratch):
    long_genre = "g" * 65
    parts = [[(1, "t1", "movie", "A", "A", "0", "99999", None, None, long_genre)],
             [(2, "t2", "movie", "B", "B", "0")],
             [(3, "t3", "movie", "C", "C", "0", "99999"), (4, "t2", "movie", "B", "B", "0", "99999", None, None, long_genre)]]
    assert catalog.quarantine_summary(spark, scratch).collect() == []
    for part in parts:
        catalog.load_catalog(spark, _feeds(spark, title_feed=part), scratch, ["title_basics", "basics_genres"])
    assert _rows(catalog.quarantine_summary(spark, scratch), "table_name", "rule", "run_no", "rejects") == [
        # The genre of the first line is an orphan: its title was rejected.
        ("basics_genres", "length", 1, 0), ("basics_genres", "length", 2, 0), ("basics_genres", "length", 3, 1),
        ("title_basics", "range", 1, 1), ("title_basics", "range", 2, 0), ("title_basics", "range", 3, 2)]


def test_strict_load_needs_only_the_keys_that_parents_lack(spark, scratch):
    feeds = _feeds(spark, title_feed=[(1, "t1", "movie", "A", "A", "0")],
                   rating_feed=[(1, "gone", "99.95", "1"), (2, "t1", "7.0", "2"), (3, "t1", "8.0", "2")],
                   episode_feed=[(1, "gone", "t1"), (2, "t1", None), (3, "t1", None)])
    run = catalog.load_catalog(spark, feeds, scratch + "/usual", ["ratings", "episodes"], with_parents=True)
    strict.strict_load(spark, "ratings", feeds, run.absent("ratings"), scratch + "/strict", absent=True)
    assert [tuple(map(str, r)) for r in read_table(spark, scratch + "/strict", "ratings").collect()] == [("t1", "7.0", "2")]
    with pytest.raises(strict.RuleBroken, match="episodes: line 2, item 0 breaks parenttconst not_null"):
        strict.strict_load(spark, "episodes", feeds, run.absent("episodes"), scratch + "/strict", absent=True)
    assert not table_exists(spark, scratch + "/strict", "episodes")
