"""Backup-log entries, retention, listing and manifests (all made up for the tests)."""

import datetime as dt

from reelkeep.plans import backup_log as L

POSTS = "post_id long, received_at timestamp, body string"
NOW = dt.datetime(2026, 3, 1, 12, 0, 0)


def _entry(extra=""):
    return '{"node": "n1", "stanza": "s1", "dbname": "db", "type": "full"' + extra + "}"


def test_ids_and_validation(spark):
    posts = spark.createDataFrame([
        (1, NOW, _entry(', "when": "1970-01-01T00:01:40.9Z", "label": "b1"')),
        (2, NOW, _entry(', "when": "1970-01-01T00:01:40.9Z", "label": ""')),
        (3, NOW, _entry(', "when": "1970-01-01T00:01:40.9Z", "label": null')),
        (4, NOW, _entry(', "when": "yesterday"')),
        (5, NOW, '{"node": "n1", "stanza": "s1", "type": "full"}'),
        (6, NOW, _entry()),
        (7, NOW, _entry(', "when": "1970-01-01T00:01:40.9Z", "label": "b1"')),
    ], POSTS)
    got = {r["seq"]: r["id"] for r in L.log_append(posts).collect()}
    assert got == {1: "100:b1", 2: "100:full", 3: "100:full", 6: f"{int(NOW.replace(tzinfo=dt.timezone.utc).timestamp())}:full",
                   7: "100:b1"}
    assert sorted(r["seq"] for r in L.rejected_posts(posts).collect()) == [4, 5]
    assert "wal_start" not in L.public_view(L.log_append(posts)).columns


def test_retain_and_tail(spark):
    log = spark.createDataFrame([(i, '{"id": "x", "when": "2026-01-01 00:00:00+00:00", "node": "n", '
                                     '"stanza": "s", "dbname": "d", "type": "full"}') for i in range(1, 502)],
                                "seq long, payload string")
    assert sorted(r["seq"] for r in L.retain(log).collect()) == list(range(2, 502))
    assert [r["seq"] for r in L.tail(log, limit=0).collect()] == [501]
    broken = log.where("seq < 500").unionByName(
        spark.createDataFrame([(500, "not json"), (501, "null")], "seq long, payload string"))
    assert sorted(r["seq"] for r in L.tail(broken, limit=3).collect()) == [499]


def test_manifests(spark):
    item = '{"label": "L%d", "timestamp": %s, "database-backup-size": "1.5KB", "repo1": {"backup-set-size": "2.5B"}}'
    manifests = spark.createDataFrame([
        (1, NOW, "n", "s", "full", '[{"backup": [{"backup": [%s, %s]}]}]' % (
            item % (1, '{"stop": "2026-01-01T00:00:00Z"}'), item % (2, '{"stop": "2026-01-02T00:00:00Z"}'))),
        (2, NOW, "n", "s", "diff", '{"backup": {"backup": [%s]}}' % (item % (3, '{"stop-epoch": 100}'))),
        (3, NOW, "n", "s", "incr", '{"backup": [{"backup": [%s]}]}' % (item % (4, "{}"))),
        (4, NOW, "n", "s", "full", '{"backup": [{"backup": []}]}'),
        (5, NOW, "n", "s", "snapshot", '{"backup": [{"backup": [%s]}]}' % (item % (5, "{}"))),
        (6, NOW, "n", "s", "full", '{"backup": [{"backup": [%s'),
    ], "manifest_id long, captured_at timestamp, node string, stanza string, backup_type string, info_json string")
    got = {r["manifest_id"]: (r["label"], r["when"], r["db_backup_bytes"], r["repo_size_bytes"])
           for r in L.manifest_to_log(manifests).collect()}
    assert got == {1: ("L2", dt.datetime(2026, 1, 2), 1536, 2), 2: ("L3", dt.datetime(1970, 1, 1, 0, 1, 40), 1536, 2),
                   3: ("L4", NOW, 1536, 2)}
    assert sorted(r["manifest_id"] for r in L.rejected_manifests(manifests).collect()) == [4, 5, 6]
    assert L.parse_sizes(manifests).count() == 5


def test_chain(spark):
    posts = spark.createDataFrame([
        (1, NOW, '{"node": "n", "stanza": "a", "dbname": "d", "type": "incr", "when": "2026-01-01T00:00:00Z"}'),
        (2, NOW, '{"node": "n", "stanza": "a", "dbname": "d", "type": "full", "when": "2026-01-02T00:00:00Z"}'),
        (3, NOW, '{"node": "n", "stanza": "a", "dbname": "d", "type": "incr", "when": "2026-01-03T00:00:00Z"}'),
        (4, NOW, '{"node": "n", "stanza": "a", "dbname": "d", "type": "diff", "when": "2026-01-04T00:00:00Z"}'),
        (5, NOW, '{"node": "n", "stanza": "b", "dbname": "d", "type": "diff", "when": "2026-01-04T00:00:00Z"}'),
    ], POSTS)
    got = {r["seq"]: (r["base_seq"], r["chain_ok"]) for r in L.backup_chain(L.log_append(posts)).collect()}
    assert got == {1: (None, False), 2: (None, True), 3: (2, True), 4: (2, True), 5: (None, False)}


def test_byte_counts_are_whole_numbers(spark):
    counts = ["10", "10.0", "1e1", "-3", "null", '"10"']
    body = '{"node": "a", "stanza": "s", "dbname": "d", "type": "full", "repo_size_bytes": %s, "duration_sec": 1.5}'
    posts = spark.createDataFrame([(i, NOW, body % n) for i, n in enumerate(counts)],
                                  POSTS)
    assert {r["seq"]: r["repo_size_bytes"] for r in L.log_append(posts).collect()} == {0: 10, 3: -3, 4: None}
