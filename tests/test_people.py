"""The person table over time against a replay of the same requests, one by
one.  All people and requests are made up."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from reelkeep.plans import people as P
from reelkeep.plans.backup_log import expire_backups
from reelkeep.streaming.traffic import current_traffic, start_traffic, traffic

PERSON = "nconst string, primaryname string, birthyear smallint, deathyear smallint"
REQUEST = "request_id long, received_at timestamp, route string, upsert string, body string"
START = datetime(2026, 5, 1, tzinfo=timezone.utc)


def made_up_requests(n, seed):
    """Valid single and batch writes of a few people, some rejected, some late."""
    rng, rows, replay = random.Random(seed), [], []
    for request_id in range(1, n + 1):
        at = START + timedelta(hours=request_id * 3 - rng.choice([0, 0, 0, 50]), minutes=7)
        upsert = rng.choice([True, False])
        items = [(rng.choice(["hot", "hot", "n1", "n2", "n3", "n4"]), rng.choice("AB"), rng.choice([None, 1990]))
                 for _ in range(rng.randint(0, 3))]
        bad = rng.random() < 0.2
        people = [{"nconst": c, "primaryName": name, "birthYear": year} for c, name, year in items]
        if bad:
            people.append({"nconst": "x", "primaryName": "too short an id"})
        if len(people) == 1 and not bad:
            rows.append((request_id, at, "/name_basics", str(upsert), json.dumps(people[0])))
        else:
            rows.append((request_id, at, "/name_basics/batch", None, json.dumps({"items": people, "upsert": upsert})))
        replay.append((request_id, at, upsert, [] if bad else items, bad))
    return rows, replay


def play(table, replay):
    """Apply requests to a dict, and note every version that begins."""
    versions = {key: [(value, None)] for key, value in table.items()}
    for request_id, _, upsert, items, _ in replay:
        for key, name, year in items:
            new = (name, year, None)
            if (upsert or key not in table) and table.get(key) != new:
                table[key] = new
                versions.setdefault(key, []).append((new, request_id))
    return versions


@pytest.fixture(scope="module")
def written(spark):
    rows, replay = made_up_requests(120, 3)
    return spark.createDataFrame(rows, REQUEST), replay


def test_history_is_that_of_a_replay(spark, written):
    requests, replay = written
    stored = {"n1": ("A", 1990, None), "n9": ("Z", None, None)}
    people = spark.createDataFrame([(k, *v) for k, v in stored.items()], PERSON)
    received = {r[0]: r[1] for r in replay}
    expected = []
    for key, own in play(dict(stored), replay).items():
        for n, (value, begun) in enumerate(own, 1):
            ended = own[n][1] if n < len(own) else None
            expected.append((key, n, *value, begun, begun and received[begun].timestamp(), ended))
    got = [(*tuple(r)[:6], r.written_at and r.written_at.timestamp(), r.to_request)
           for r in P.person_history(people, requests).collect()]
    assert sorted(got) == sorted(expected)


def test_people_at_a_moment(spark, written):
    requests, replay = written
    rows = [(n, START + timedelta(hours=h), "full", key, "S", None, None)
            for n, h, key in [(1, 60, "n1"), (1, 61, "n8"), (2, 200, "n2"), (3, 200, "n3")]]
    snapshots = spark.createDataFrame(
        rows, "snapshot_no int, taken_at timestamp, backup_type string, " + PERSON)
    for hours, base, since in [(30, [], -999), (60, [], -999), (61, ["n1", "n8"], 61), (150, ["n1", "n8"], 61), (290, ["n3"], 200)]:
        target = START + timedelta(hours=hours)
        table = {key: ("S", None, None) for key in base}
        play(table, [r for r in replay if START + timedelta(hours=since) < r[1] <= target])
        got = {r.nconst: tuple(r)[1:] for r in P.people_at(snapshots, requests, target).collect()}
        assert got == table


def test_merge_keeps_edits_and_flags_conflicts(spark):
    a, b, c = ("A", 1, None), ("B", None, None), ("C", None, 2)
    #           old, edited, new -> merged row, edited, conflict
    cases = {"same": (a, a, a, (a, False, False)), "corrected": (a, a, b, (b, False, False)), "dropped": (a, a, None, None),
             "edited": (a, b, a, (b, True, False)), "both alike": (a, b, b, (b, True, False)),
             "conflict": (a, b, c, (b, True, True)), "edited, dropped": (a, b, None, (b, True, True)),
             "added": (None, a, None, (a, True, False)), "added twice": (None, a, b, (a, True, True)),
             "delivered": (None, None, a, (a, False, False))}
    frames = [spark.createDataFrame([(key, *case[i]) for key, case in cases.items() if case[i]], PERSON) for i in range(3)]
    got = {r.nconst: (tuple(r)[1:4], r.edited, r.conflict) for r in P.merge_delivery(*frames).collect()}
    assert got == {key: case[3] for key, case in cases.items() if case[3]}


def test_traffic_stream_survives_restarts_and_late_requests(spark, written, scratch):
    requests, replay = written
    days = {}
    for _, at, _, items, bad in replay:
        route = "/name_basics" if len(items) == 1 and not bad else "/name_basics/batch"
        count = days.setdefault((at.date(), route), [0, 0, 0])
        count[0] += 1
        count[1] += bad
        count[2] += len(items)
    source, root = scratch + "/requests", scratch + "/traffic"
    rows = sorted(requests.collect())
    for part in (rows[:50], rows[50:51], rows[51:]):
        spark.createDataFrame(part, REQUEST).coalesce(1).write.mode("append").parquet(source)
        start_traffic(spark, source, root, root + "/_checkpoint", files_per_batch=1).awaitTermination()
    start_traffic(spark, source, root, root + "/_checkpoint").awaitTermination()  # nothing new
    got = {(r.day, r.route): [r.requests, r.rejected, r.items] for r in current_traffic(spark, root).collect()}
    assert got == days


def test_traffic_days_are_utc(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        late = spark.createDataFrame([(1, datetime(2026, 3, 1, 23, 59, tzinfo=timezone.utc), "/name_basics", None, "{}")], REQUEST)
        assert str(traffic(late).collect()[0].day) == "2026-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def plain_retention(entries, retain_full, retain_diff):
    """Follow every chain of a stanza entry by entry."""
    keep = {}
    for stanza in {e[1] for e in entries}:
        own = sorted((e for e in entries if e[1] == stanza), key=lambda e: (e[3], e[0]))
        fulls = [e[0] for e in own if e[2] == "full"]
        bases = [e[0] for e in own if e[2] != "incr"]
        last_full = previous = None
        for seq, _, kind, _ in own:
            if kind == "full":
                keep[seq], last_full = seq in fulls[len(fulls) - min(retain_full, len(fulls)):], seq
            elif kind == "diff":
                keep[seq] = keep.get(last_full, False) and seq in bases[len(bases) - min(retain_diff, len(bases)):]
            else:
                keep[seq] = keep.get(previous, False)
            previous = seq
    return keep


@pytest.mark.parametrize("retain_full, retain_diff", [(2, 3), (1, 1), (0, 2), (50, 9)])
def test_retention_follows_the_chains(spark, retain_full, retain_diff):
    rng = random.Random(8)
    entries = [(seq, rng.choice(["hot", "hot", "a", "b"]), rng.choice(["full", "diff", "incr", "incr"]),
                START + timedelta(hours=rng.randint(0, 60))) for seq in range(250)]
    frame = spark.createDataFrame(entries, "seq long, stanza string, type string, when timestamp")
    got = {r.seq: r.keep for r in expire_backups(frame, retain_full, retain_diff, partitions=5).collect()}
    assert got == plain_retention(entries, retain_full, retain_diff)
