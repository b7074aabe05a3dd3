"""Keyed writes: insert-ignore, upsert and an ordered mix, against a
one-item-at-a-time replay."""

import random

from reelkeep.operators.keys import apply_ordered, insert_ignore, upsert

SCHEMA = "k string, v string"


def test_upsert_copies_nulls(spark):
    stored = spark.createDataFrame([("n1", "A")], SCHEMA)
    rows = spark.createDataFrame([("n1", "B", 1), ("n1", None, 2)], "k string, v string, o int")
    out = upsert(stored, rows.select("k", "v", "o"), ["k"], ["o"]).collect()
    assert [tuple(r) for r in out] == [("n1", None)]


def test_insert_ignore_keeps_stored_and_first(spark):
    stored = spark.createDataFrame([("n1", "A")], SCHEMA)
    rows = spark.createDataFrame([("n1", "X", 1), ("n2", "B", 2), ("n2", "C", 3)], "k string, v string, o int")
    out = insert_ignore(stored, rows, ["k"], ["o"])
    assert sorted(tuple(r) for r in out.collect()) == [("n1", "A"), ("n2", "B")]
    again = insert_ignore(out, rows, ["k"], ["o"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())


def _replay(stored, items):
    table = dict(stored)
    for k, v, _, _, is_up in sorted(items, key=lambda x: (x[2], x[3])):
        if is_up or k not in table:
            table[k] = v
    return sorted(table.items())


def test_apply_ordered_equals_replay(spark):
    rnd = random.Random(7)
    stored = [(f"k{i}", f"s{i}") for i in range(0, 12, 2)]
    items = [(f"k{rnd.randrange(12)}", f"v{n}", n // 3, n % 3, rnd.random() < 0.5) for n in range(60)]
    sdf = spark.createDataFrame(stored, SCHEMA)
    idf = spark.createDataFrame(items, "k string, v string, r int, p int, up boolean")
    out = apply_ordered(sdf, idf, ["k"], ["r", "p"], "up")
    assert sorted(tuple(r) for r in out.collect()) == _replay(stored, items)


def test_mixed_new_key(spark):
    # New key: insert A, upsert B, insert C gives B; stored key with an insert is unchanged.
    stored = spark.createDataFrame([("s", "D0")], SCHEMA)
    items = spark.createDataFrame([("n", "A", 1, 1, False), ("n", "B", 2, 1, True), ("n", "C", 3, 1, False),
                                   ("s", "D", 4, 1, False)], "k string, v string, r int, p int, up boolean")
    out = apply_ordered(stored, items, ["k"], ["r", "p"], "up")
    assert sorted(tuple(r) for r in out.collect()) == [("n", "B"), ("s", "D0")]
