"""Look-backs within groups, one of them very large, against a plain replay."""

import random

from pyspark.sql import functions as F

from reelkeep.operators.sequence import look_back


def _replay(rows):
    out = {}
    by_group = {}
    for g, t, v, m in sorted(rows, key=lambda r: (r[0], r[1])):
        seen = by_group.setdefault(g, [])
        previous = seen[-1][0] if seen else None
        marked = [val for val, mk in seen if mk]
        out[v] = (previous, marked[-1] if marked else None)
        seen.append((v, m))
    return out


def test_look_back_matches_replay_with_a_hot_group(spark):
    rnd = random.Random(11)
    rows = []
    for v in range(600):
        group = "hot" if v % 3 else f"g{rnd.randrange(20)}"
        rows.append((group, rnd.randrange(10_000) * 1000 + v, v, rnd.random() < 0.2))
    df = spark.createDataFrame(rows, "g string, t long, v long, m boolean")
    expected = _replay(rows)
    for parts in (1, 4, 13):
        got = {r["v"]: (r["_previous"], r["_last_marked"])
               for r in look_back(df, "g", ["t", "v"], "v", F.col("m"), parts).collect()}
        assert got == expected
