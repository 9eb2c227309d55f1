"""Rankings: ties, limits, numbering and count groups."""

from __future__ import annotations

from pyspark.sql import functions as F
from ntscope.operators.dominance import overtakers
from ntscope.operators.numbering import number_rows

TIES = [("a", 5), ("b", 5), ("c", 5), ("d", 4), ("e", 4), ("f", 3)]


def counts(spark, rows=TIES):
    return spark.createDataFrame(rows, "key string, n bigint")


def test_number_rows_is_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(9)
    got = sorted((r.v, r.i) for r in number_rows(df, [F.asc("v")], "i", start=0).collect())
    assert got == [(v, v) for v in range(1000)]


def test_number_rows_with_further_columns(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 200).alias("wide"), "id")
    numbered = number_rows(rows, [F.asc("key")], "place")
    counts_ = numbered.agg(F.count_distinct("place"), F.min("place"), F.max("place")).first()
    assert tuple(counts_) == (300_000, 1, 300_000)


def test_overtakers_counts_every_row(spark):
    landed = [3, 1, 2, 0, 4]  # made-up landing order of files a to e
    files = spark.createDataFrame(list(zip("abcde", landed, strict=True)), "name string, at int")
    got = {r.name: r.late for r in overtakers(spark, files, [F.asc("name")], [F.asc("at")], "late").collect()}
    assert got == {"a": 3, "b": 1, "c": 1, "d": 0, "e": 0}
