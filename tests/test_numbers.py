"""Number grammars of text input.  The lines below are made up for the test."""

import pytest
from pyspark.sql import functions as F

from pointstream.functions.numbers import parse_decimal, parse_integer

DECIMALS = [
    ("1.5", 1.5), (" 2 ", 2.0), ("-.5", -0.5), ("1.", 1.0), ("1e3", 1000.0), ("1_000.5", 1000.5),
    ("１２.５", 12.5), ("+3", 3.0), ("\t4\r", 4.0), ("1e-400", 0.0),
    ("nan", None), ("inf", None), ("-Infinity", None), ("", None), ("lat", None),
    ("1__0", None), ("_1", None), ("1_", None), ("1e400", None), ("1.2.3", None), ("1d", None),
    ("0x10", None), ("1 2", None),
]
INTEGERS = [
    ("12", 12), (" +0012 ", 12), ("-7", -7), ("1_000", 1000), ("７８", 78),
    ("٣٤", 34), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("5.0", None), ("", None), ("abc", None), ("1e3", None),
    ("--1", None), ("1__0", None),
]


@pytest.mark.parametrize("text,value", DECIMALS)
def test_decimal_fields(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(parse_decimal(F.col("s"))).first()[0]
    assert got == value


@pytest.mark.parametrize("text,value", INTEGERS)
def test_integer_lines(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(parse_integer(F.col("s"))).first()[0]
    assert got == value


def test_python_grammar_agrees(spark):
    texts = [t for t, _ in DECIMALS] + [t for t, _ in INTEGERS]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", parse_decimal(F.col("s")).alias("d"),
                     parse_integer(F.col("s")).alias("i")).collect()
    for r in rows:
        try:
            want_d = float(r["s"])
            if want_d != want_d or abs(want_d) == float("inf"):
                want_d = None
        except ValueError:
            want_d = None
        try:
            want_i = int(r["s"])
            if not -(2 ** 63) <= want_i < 2 ** 63:
                want_i = None
        except ValueError:
            want_i = None
        assert r["d"] == want_d, r["s"]
        assert r["i"] == want_i, r["s"]


def test_very_long_numbers(spark):
    long = "0" + "_0" * 20_000
    df = spark.createDataFrame([(long,), (long + "_",), ("x" * 1_000_000,)], "s string")
    found = df.select(parse_integer(F.col("s")), parse_decimal(F.col("s"))).collect()
    assert [tuple(r) for r in found] == [(0, 0.0), (None, None), (None, None)]
