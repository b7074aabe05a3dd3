"""Streaming loads over several files and a restart equal the batch load."""

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from reelkeep.plans import catalog
from reelkeep.plans.backup_log import log_append
from reelkeep.sources.feeds import Feeds
from reelkeep.specs import PERSON_SCHEMA, feed_schema
from reelkeep.streaming.feed_loads import start_feed_load, stream_table
from reelkeep.streaming.log_stream import start_log_stream
from reelkeep.streaming.person_writes import current_people, start_person_writes


def _write_part(df, folder, low, high):
    df.where((F.col("line_no") > low) & (F.col("line_no") <= high)).coalesce(1).write.mode("append").parquet(folder)


def test_ratings_stream_survives_restart(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    feeds = Feeds(spark, sf_dir)
    warehouse = tempfile.mkdtemp(prefix="reelkeep-test-")
    batch = catalog.load_catalog(spark, feeds, warehouse, ["title_basics", "ratings"])
    expected = sorted(tuple(r) for r in batch.table("ratings").collect())

    source = tempfile.mkdtemp(prefix="reelkeep-src-") + "/ratings"
    root = tempfile.mkdtemp(prefix="reelkeep-stream-")
    ckpt = root + "/_checkpoint"
    n = feeds["rating_feed"].count()
    cuts = [0, n // 3, 2 * n // 3, n]
    for lo, hi in zip(cuts[:2], cuts[1:3]):
        _write_part(feeds["rating_feed"], source, lo, hi)
    start_feed_load(spark, source, "ratings", warehouse, root, ckpt).awaitTermination()
    # A restart with more data: the checkpoint skips the files already loaded.
    _write_part(feeds["rating_feed"], source, cuts[2], cuts[3])
    start_feed_load(spark, source, "ratings", warehouse, root, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in stream_table(spark, root, "ratings").collect())
    assert got == expected


def test_person_feed_stream_keeps_first_row_across_batches(spark, scratch):
    # Made-up person rows: ids repeat within a file and across files, and one
    # row breaks the name length rule.
    rows = [
        (1, "nm01", " Ada ", "1900", "\\N", "actor", "tt1"),
        (2, "nm02", "Bo", "x", "1990", None, None),
        (3, "nm01", "Ada again", "1901", None, None, None),
        (4, "nm03", "C" * 600, None, None, None, None),
        (5, "nm02", "Bo later", None, None, None, None),
        (6, "nm04", None, "99999", None, None, None),
        (7, "nm03", "Cy", None, None, None, None),
    ]
    cols = "line_no long, nconst string, primaryName string, birthYear string, deathYear string, " \
           "primaryProfession string, knownForTitles string"
    feed = spark.createDataFrame(rows, cols)
    feeds = Feeds(spark, scratch, {"name_feed": feed})
    warehouse = scratch + "/warehouse"
    expected = sorted(tuple(r) for r in
                      catalog.load_catalog(spark, feeds, warehouse, ["name_basics"]).table("name_basics").collect())
    source = scratch + "/source"
    root = scratch + "/stream"
    for lo, hi in [(0, 3), (3, 5), (5, 7)]:
        _write_part(feed, source, lo, hi)
    start_feed_load(spark, source, "name_basics", scratch + "/none", root, root + "/_checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in stream_table(spark, root, "name_basics").collect())
    assert got == expected
    # nm03's first row is quarantined (name too long), so its later row wins;
    # nm04's only row breaks the year range.
    assert got == [("nm01", "Ada", 1900, None), ("nm02", "Bo", None, 1990), ("nm03", "Cy", None, None)]


def _age(folder, days):
    """Give the files of a folder times so many days back."""
    then = time.time() - days * 86400
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (then, then))


def _arrive(df, source, days):
    """Write one file into a watched folder, as old as ``days``."""
    staging = tempfile.mkdtemp(prefix="reelkeep-part-") + "/part"
    df.coalesce(1).write.parquet(staging)
    _age(staging, days)
    os.makedirs(source, exist_ok=True)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            shutil.copy2(os.path.join(staging, name), os.path.join(source, name))


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_earliest_line_wins_whatever_the_file_order(spark, scratch, files_per_batch):
    # Made-up ratings: tt1 is sent three times, tt2 twice, tt9 is no title.
    rows = [(1, "tt1", "7.5", "10"), (2, "tt2", "x", "10"), (3, "tt2", "6.0", "20"),
            (4, "tt1", "1.0", "1"), (5, "tt9", "5.0", "5"), (6, "tt1", "2.0", "2"), (7, "tt2", "3.0", "3")]
    ratings = spark.createDataFrame(rows, feed_schema("rating_feed"))
    title = [(i, f"tt{i}", "movie", "A", "A", "0", "1990", None, "90", None) for i in (1, 2)]
    feeds = Feeds(spark, scratch, {"rating_feed": ratings,
                                   "title_feed": spark.createDataFrame(title, feed_schema("title_feed"))})
    warehouse = scratch + "/warehouse"
    run = catalog.load_catalog(spark, feeds, warehouse, ["title_basics", "ratings"])
    expected = sorted(tuple(r) for r in run.table("ratings").collect())
    source, root = scratch + "/source", scratch + "/stream"

    def load():
        start_feed_load(spark, source, "ratings", warehouse, root, root + "/_checkpoint",
                        files_per_batch).awaitTermination()

    _arrive(ratings.where("line_no > 5"), source, 3)
    _arrive(ratings.where("line_no between 3 and 5"), source, 1)
    load()
    _arrive(ratings.where("line_no < 3"), source, 30)  # late, and older than all files read so far
    load()
    assert sorted(tuple(r) for r in stream_table(spark, root, "ratings").collect()) == expected
    assert len(expected) == 2


def test_person_writes_ignore_file_order(spark, scratch):
    # Made-up requests: inserts and upserts of the same people.
    def write(number, upsert, person, name):
        return number, "/name_basics", upsert, f'{{"nconst": "{person}", "primaryName": "{name}"}}'

    requests = spark.createDataFrame(
        [write(1, "false", "nm1", "first insert"), write(2, "true", "nm2", "early upsert"),
         write(3, "false", "nm1", "second insert"), write(4, "true", "nm2", "last upsert"),
         write(5, "false", "nm2", "late insert"), write(6, "false", "nm3", "insert over stored")],
        "request_id long, route string, upsert string, body string")
    base = spark.createDataFrame([("nm3", "stored", None, None), ("nm4", "untouched", 1900, None)], PERSON_SCHEMA)
    source, root = scratch + "/source", scratch + "/writes"
    for where, days in [("request_id > 3", 2), ("request_id = 3", 1), ("request_id < 3", 30)]:
        _arrive(requests.where(where), source, days)
        start_person_writes(spark, source, root, root + "/_checkpoint").awaitTermination()
    got = {r["nconst"]: r["primaryname"] for r in current_people(spark, base, root + "/changes").collect()}
    assert got == {"nm1": "first insert", "nm2": "last upsert", "nm3": "stored", "nm4": "untouched"}
    assert spark.read.parquet(root + "/receipts").count() == 6


def test_log_takes_posts_that_arrive_late(spark, data_root, scratch):
    posts = spark.read.parquet(os.path.join(data_root, "sf0.001", "backup_posts.parquet"))
    source, log = scratch + "/source", scratch + "/log"
    for where, days in [("post_id % 2 = 0", 0), ("post_id % 2 = 1", 30)]:
        _arrive(posts.where(where), source, days)
        start_log_stream(spark, source, log, scratch + "/_checkpoint").awaitTermination()
    assert spark.read.parquet(log).count() == log_append(posts).count()
