"""Reading and writing feeds as text files, cut into many small splits."""

import os

import pytest

from reelkeep.sources import lines as L
from reelkeep.sources.feeds import feeds_from_files, read_tsv, write_quoted_tsv, write_tsv
from reelkeep.sources.quoted import read_quoted_tsv

COLUMNS = ["a", "b", "c"]


@pytest.fixture
def small_splits(spark):
    """Let a few hundred bytes of text make many splits."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", 97)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def texts(rng_seed, n):
    import random
    rng = random.Random(rng_seed)
    alphabet = ['"', "\t", "\n", "\r", " ", "x", "é", "\\N", ",", '""']
    return [(i + 1, *["".join(rng.choice(alphabet) for _ in range(rng.choice([0, 1, 3, 9, 60]))) for _ in COLUMNS])
            for i in range(n)]


@pytest.mark.parametrize("broadcast_limit", [L.BROADCAST_SPLITS, 0])
def test_quoted_fields_survive_any_split(spark, scratch, small_splits, monkeypatch, broadcast_limit):
    monkeypatch.setattr(L, "BROADCAST_SPLITS", broadcast_limit)
    rows = texts(4, 90)
    rows[5] = (6, None, "x", None)
    frame = spark.createDataFrame(rows, "line_no long, a string, b string, c string")
    write_quoted_tsv(frame, scratch + "/q", COLUMNS, parts=3)
    got = read_quoted_tsv(spark, scratch + "/q", ["c", "a", "b", "d"], required=["a"])
    assert got.columns == ["line_no", "c", "a", "b", "d"]
    expected = [(n, c or "", a or "", b or "", None) for n, a, b, c in rows]
    assert sorted(map(tuple, got.collect())) == expected


def test_quoted_file_that_ends_inside_quotes_fails(spark, scratch):
    with open(scratch + "/bad.tsv", "w") as file:
        file.write('a\tb\n"1"\t"never closed\n')
    with pytest.raises(Exception, match="ends inside quotes"):
        read_quoted_tsv(spark, scratch + "/bad.tsv", ["a", "b"]).collect()


@pytest.mark.parametrize("broadcast_limit", [L.BROADCAST_SPLITS, 0])
def test_plain_lines_keep_their_numbers(spark, scratch, small_splits, monkeypatch, broadcast_limit):
    monkeypatch.setattr(L, "BROADCAST_SPLITS", broadcast_limit)
    rows = texts(8, 120)
    rows[3] = (4, None, "x", None)
    rows[4] = (5, "only", None, None)
    frame = spark.createDataFrame(rows, "line_no long, a string, b string, c string")
    write_tsv(frame, scratch + "/t", ["b", "a", "c"], parts=3)
    spaces = str.maketrans("\t\n\r", "   ")

    def field(text):
        return text and text.translate(spaces)

    got = read_tsv(spark, scratch + "/t", COLUMNS, required=["a"])
    expected = [tuple(map(field, row[1:])) for row in rows]
    expected[4] = ("only", "", None)  # b stands before a in the file
    assert [tuple(r)[1:] for r in sorted(got.collect())] == expected
    assert sorted(r.line_no for r in got.collect()) == list(range(1, 121))


def test_plain_lines_are_not_shuffled(spark, scratch):
    frame = spark.createDataFrame(texts(1, 9), "line_no long, a string, b string, c string")
    write_tsv(frame, scratch + "/t", COLUMNS)
    plan = read_tsv(spark, scratch + "/t", COLUMNS)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_missing_header_or_file(spark, scratch):
    frame = spark.createDataFrame(texts(1, 3), "line_no long, a string, b string, c string")
    write_tsv(frame, scratch + "/title.basics.tsv", COLUMNS)
    with pytest.raises(ValueError, match="tconst"):
        read_tsv(spark, scratch + "/title.basics.tsv", ["tconst"], required=["tconst"])
    with pytest.raises(FileNotFoundError, match="name.basics.tsv, title.akas.tsv"):
        feeds_from_files(spark, scratch)


def test_files_without_lines_give_no_rows(spark, scratch):
    open(os.path.join(scratch, "empty.tsv"), "w").close()
    assert read_tsv(spark, scratch + "/empty.tsv", COLUMNS, required=["a"]).collect() == []
    assert read_quoted_tsv(spark, scratch + "/empty.tsv", COLUMNS, required=["a"]).collect() == []
