"""Field cleaning and typing rules on small hand-made values."""

from pyspark.sql import functions as F

from reelkeep.functions.sizes import size_bytes
from reelkeep.functions.text import (
    INT32, clean, dec_out_of_range, dec_value, flag, int_value, list_items, out_of_range,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_clean(spark):
    got = _one(spark, [" a ", " \\N ", "", "\\n", " a ", None, "　 ", "a b"], clean)
    assert got == ["a", None, None, "\\n", "a", None, None, "a b"]


def test_clean_is_idempotent(spark):
    values = [" x ", "\\N", "  ", "y", None]
    once = _one(spark, values, clean)
    twice = _one(spark, once, clean)
    assert once == twice


def test_int_value(spark):
    got = _one(spark, ["007", "+5", "1.0", "1e3", "n/a", "1_000", "７８", "-12", "1__0",
                       "99999999999999999999", " 42 ", "19x5"], int_value)
    assert got == [7, 5, None, None, None, 1000, 78, -12, None, None, 42, None]


def test_int_range(spark):
    got = _one(spark, ["2147483648", "12", "99999999999999999999", "x", None], lambda c: out_of_range(c, INT32))
    assert got == [True, False, True, False, False]


def test_dec_value(spark):
    got = _one(spark, ["7.25", "8.35", ".5", "1d", "nan", "99.95", "7,5", "-0.04", " 6.4 ", "7."], dec_value)
    assert [None if v is None else str(v) for v in got] == ["7.3", "8.4", "0.5", None, None, None, None,
                                                             "0.0", "6.4", "7.0"]


def test_decimals_in_other_spellings(spark):
    got = _one(spark, ["7e0", "７.２", "1_0.5", "72E-1", "+.5e+1", "1__0", "7e", "7_", "1_.5", "e1", "5.e0"], dec_value)
    assert [None if v is None else str(v) for v in got] == ["7.0", "7.2", "10.5", "7.2", "5.0", None, None, None, None,
                                                             None, "5.0"]


def test_dec_out_of_range(spark):
    got = _one(spark, ["99.95", "inf", "Infinity", "nan", "7.2", "1234", None, "x", "1e2", "1e400", "1e-400"], dec_out_of_range)
    assert got == [True, True, True, False, False, True, False, False, True, True, False]


def test_flag(spark):
    assert _one(spark, ["1", " 1 ", "0", "true", None, "2"], flag) == [True, True, False, False, False, False]


def test_list_items(spark):
    got = _one(spark, ["a, b,,a", "\\N", "a,\\N", None, " ", "x,"], list_items)
    assert got == [["a", "b", "a"], [], ["a", "\\N"], [], [], ["x"]]


def test_size_bytes(spark):
    got = _one(spark, ["1.5KB", "2 mb", "2.5B", "3.5B", "1PB", "1024", "1.2.3MB", " 2 mb", "", None, "1TB"],
               size_bytes)
    assert got == [1536, 2097152, 2, 4, None, None, None, 2097152, None, None, 1024 ** 4]
