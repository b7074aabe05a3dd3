"""Physical plans of the load and write paths: built-in expressions only, hash
or broadcast equi-joins, and per-key limits applied before the shuffle."""

import os
import tempfile

from reelkeep.plans import catalog, requests
from reelkeep.sources.feeds import Feeds
from reelkeep.specs import TABLES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _loaded(spark, data_root):
    feeds = Feeds(spark, os.path.join(data_root, "sf0.001"))
    run = catalog.load_catalog(spark, feeds, tempfile.mkdtemp(prefix="reelkeep-test-"),
                               ["title_basics", "name_basics"])
    return feeds, run


def test_principals_load_plan(spark, data_root):
    feeds, run = _loaded(spark, data_root)
    parents = {"title_basics": run.table("title_basics"), "name_basics": run.table("name_basics")}
    judged = catalog.judged_candidates("principals", feeds, parents)
    stored = spark.createDataFrame([], catalog.declared_schema("principals"))
    plan = _plan(catalog.new_rows(judged, TABLES["principals"], stored))
    assert not any(node in plan for node in PYTHON_NODES + LOOP_JOINS)
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and plan.rfind("Partial") > partial
    # The parent scans read only their key column.
    assert "FileScan parquet [tconst#" in plan or "FileScan parquet [tconst" in plan


def test_full_credits_are_exchanged_once(spark, data_root):
    feeds = Feeds(spark, os.path.join(data_root, "sf0.001"))
    run = catalog.load_catalog(spark, feeds, tempfile.mkdtemp(prefix="reelkeep-test-"), ["principals"], with_parents=True)
    spec, limit = TABLES["principals"], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        first = catalog.first_lines(run.judged("principals"), spec)
        plan = _plan(catalog.rows_of_lines(catalog.CANDIDATES["principals"](feeds), first, spec))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # One exchange of keys and lines, one of full rows.
    assert plan.count("Exchange hashpartitioning") == 2


def test_lookups_of_few_keys_exchange_no_credits(spark, data_root):
    feeds = Feeds(spark, os.path.join(data_root, "sf0.001"))
    run = catalog.load_catalog(spark, feeds, tempfile.mkdtemp(prefix="reelkeep-test-"), ["principals"], with_parents=True)
    absent = {name: catalog.absent_keys(run.table(name), name, ["principals"], feeds).localCheckpoint()
              for name in ("title_basics", "name_basics")}
    judged = catalog.judged_candidates("principals", feeds, absent, absent=True)
    assert _plan(judged).count("Exchange hashpartitioning") == 0
    assert not judged.select("line_no", "_status").exceptAll(run.judged("principals").select("line_no", "_status")).count()
    unsettled = catalog.unsettled_keys(run.judged("principals"), TABLES["principals"]).localCheckpoint()
    plan = _plan(catalog.settled_rows(feeds, unsettled, TABLES["principals"]))
    # Only the lines of repeated keys are exchanged, to be ranked.
    assert plan.count("Exchange hashpartitioning") <= 1


def test_stored_keys_meet_only_the_keys_of_candidates(spark, data_root):
    _, run = _loaded(spark, data_root)
    spec = TABLES["name_basics"]
    lines = catalog.first_lines(run.judged("name_basics"), spec, run.table("name_basics"))
    assert "_violations" not in _plan(lines) and lines.isEmpty()
    # The outcomes themselves are written without a lookup in stored tables.
    assert "_taken" not in run.judged("name_basics").columns


def test_request_apply_plan(spark, data_root):
    reqs = spark.read.parquet(os.path.join(data_root, "sf0.001", "write_requests.parquet"))
    people = spark.createDataFrame([], "nconst string, primaryname string, birthyear smallint, deathyear smallint")
    plan = _plan(requests.apply_accepted(people, reqs))
    assert not any(node in plan for node in PYTHON_NODES + LOOP_JOINS)
    assert "WindowGroupLimit" in plan
