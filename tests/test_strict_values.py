"""Strict reading of JSON, times and sizes (all values made up for the tests)."""

from pyspark.sql import functions as F

from reelkeep.functions import json as J
from reelkeep.functions.sizes import size_bytes
from reelkeep.functions.text import utc_format
from reelkeep.plans import requests as R
from reelkeep.plans.backup_log import iso_instant
from reelkeep.plans.profiling import hot_keys


def test_only_one_whole_json_document_is_read(spark):
    bodies = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} trailing', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1', "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    read = rows.select("i", J.as_type(J.field(J.parse("body"), "$.a"), "int").alias("a")).collect()
    assert {r["i"]: r["a"] for r in read} == {0: 1, 1: 1, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None}


def test_a_year_ends_with_its_digits(spark):
    rows = spark.createDataFrame([(1, "/name_basics", None, '{"nconst": "nm1", "primaryName": "A", "birthYear": "1990\\n"}')],
                                 "request_id long, route string, upsert string, body string")
    assert R.validate_records(rows).first()["reasons"] == ["birthYear"]


def test_times(spark):
    rows = spark.createDataFrame([("2026-01-02T03:04:05z",), ("2026-01-02T03:04:05Z\n",)], "t string")
    read = [r[0] for r in rows.select(iso_instant(F.col("t")).isNotNull()).collect()]
    assert read == [True, False]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = F.lit("2026-12-31T00:00:00Z").cast("timestamp")
        assert spark.range(1).select(utc_format(at, "yyyyMMdd-HHmmss")).first()[0] == "20261231-000000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_sizes_keep_all_decimals(spark):
    rows = spark.createDataFrame([("1.12345678901234TB",), ("2.5B",), (".5KB",), ("3.5B",), ("12 mb",)], "s string")
    assert [r[0] for r in rows.select(size_bytes(F.col("s"))).collect()] == [1235253802823, 2, 512, 4, 12582912]


def test_missing_keys_are_not_hot(spark):
    rows = spark.createDataFrame([("t1", None), ("t1", None), ("t2", "n1")], "tconst string, nconst string")
    found = {(r["column_name"], r["key"]) for r in hot_keys(rows, 0.3).collect()}
    assert found == {("tconst", "t1"), ("tconst", "t2"), ("nconst", "n1")}
