"""Publishing jobs: decoded literals, written files and tables, and their round trips."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from ntscope.functions import literals
from ntscope.operators.ingest import parse_ntriples


@pytest.mark.parametrize(
    "term,text",
    [
        ('"a"', "a"),
        ('""', ""),
        ('"a\\tb\\\\n\\"q\\u00e9\\U0001F600\\uFEFFz"@en', 'a\tb\\n"qé\U0001f600\ufeffz'),
        ('"' + "x\\n" * 300_000 + '"', "x\n" * 300_000),
        ('"\\ud800"', None),
        ('"\\U00110000"', None),
        ('"\\u12"', None),
    ],
    ids=["plain", "empty", "escapes", "long", "surrogate", "beyond", "short"],
)
def test_literal_text(spark, term, text):
    df = spark.createDataFrame([(term,)], "t string")
    assert df.select(literals.literal_text(F.col("t"))).first()[0] == text


def test_times_and_numbers(spark):
    times = {
        "2026-01-05T10:11:12.1234567+05:30": dt.datetime(2026, 1, 5, 4, 41, 12, 123456),
        "2026-12-31T24:00:00": dt.datetime(2027, 1, 1),
        "0000-12-31T23:30:00-01:00": dt.datetime(1, 1, 1, 0, 30),
        "10000-01-01T00:00:00+14:00": dt.datetime(9999, 12, 31, 10),
        "0001-01-01T00:00:00+01:00": None,
        "2026-02-30T00:00:00": None,
        " 2026-01-05T00:00:00": None,
        "2026-01-05": None,
    }
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert {r[0]: r[1] for r in df.select("t", literals.date_time_value(F.col("t"))).collect()} == times
    numbers = {"+1": (1.0, 1.0), ".5": (None, 0.5), "5.": (None, 5.0), "1e5": (None, None), "9" * 400: (None, None), "1 ": (None, None)}
    df = spark.createDataFrame([(t,) for t in numbers], "t string")
    rows = df.select("t", literals.integer_value(F.col("t")), literals.decimal_value(F.col("t"))).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == numbers
