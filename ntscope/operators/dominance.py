"""Counting, for every row, the rows that beat it in two orders at once.

``overtakers(df, first, second)`` counts, for each row i, the rows j that
come after i in the ``first`` order but before it in the ``second`` order.
For dump files ordered by name and by landing time, that is the number of
later-named files that landed earlier: how late the file is.

A self-join would compare all pairs. Instead both orders are turned into
row numbers (``a`` and ``p``, 0 to n-1), rows are cut into about sqrt(n)
blocks of consecutive ``a`` and sqrt(n) buckets of consecutive ``p``, and the
count splits into three exact parts:

* rows in a later block and an earlier bucket: a sqrt(n) by sqrt(n) grid
  of block-bucket counts, summed with two windows whose partitions hold
  sqrt(n) cells each;
* rows in a later block but the same bucket, and
* rows in the same block with a larger ``a``: both are counted inside one
  bucket or block (sqrt(n) rows) by ``applyInPandas``, scanning the rows in
  ``p`` order and keeping the values seen so far sorted.

Every task and group holds about sqrt(n) rows, so no task sees the table.
"""

from __future__ import annotations

import bisect
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ntscope.operators.numbering import number_rows


def _earlier_greater(value: str, out: str):
    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("p")
        seen: list[int] = []
        counts = []
        for v in pdf[value].tolist():
            counts.append(len(seen) - bisect.bisect_right(seen, v))
            bisect.insort(seen, v)
        return pd.DataFrame({"_row": pdf["_row"].to_numpy(), out: counts})

    return count


def overtakers(
    spark: SparkSession, df: DataFrame, first: list[Column], second: list[Column], name: str
) -> DataFrame:
    """Add ``name``: rows after this one in ``first`` order but before it in ``second`` order.

    Both orders must be total (break ties with a unique column).
    """
    cols = df.columns
    rows = number_rows(df, first, "a", start=0)
    rows = number_rows(rows, second, "p", start=0).withColumn("_row", F.col("a")).checkpoint()
    n = rows.count()
    if n == 0:
        return rows.select(*cols, F.lit(0).cast("bigint").alias(name))
    size = max(1, math.isqrt(n - 1) + 1)
    nb = (n + size - 1) // size
    rows = rows.select(
        *cols, "_row", "a", "p",
        (F.col("a") / size).cast("bigint").alias("blk"),
        (F.col("p") / size).cast("bigint").alias("tb"),
    ).checkpoint()

    # later block, earlier bucket: prefix sums over the dense block-bucket grid
    cells = rows.groupBy("blk", "tb").agg(F.count(F.lit(1)).alias("g"))
    grid = spark.range(nb * nb).select(
        (F.col("id") / nb).cast("bigint").alias("blk"), (F.col("id") % nb).alias("tb")
    ).join(cells, ["blk", "tb"], "left").fillna(0, subset=["g"])
    before = Window.partitionBy("blk").orderBy("tb").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("pre", F.coalesce(F.sum("g").over(before), F.lit(0)))
    later = Window.partitionBy("tb").orderBy(F.desc("blk")).rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("c", F.coalesce(F.sum("pre").over(later), F.lit(0)))
    cross = rows.join(grid.select("blk", "tb", "c"), ["blk", "tb"]).select("_row", "c")

    # later block, same bucket; and same block, larger a
    same_bucket = rows.select("_row", "p", "tb", "blk").groupBy("tb").applyInPandas(
        _earlier_greater("blk", "c"), "_row long, c long"
    )
    same_block = rows.select("_row", "p", "blk", "a").groupBy("blk").applyInPandas(
        _earlier_greater("a", "c"), "_row long, c long"
    )
    totals = (
        cross.unionByName(same_bucket)
        .unionByName(same_block)
        .groupBy("_row")
        .agg(F.sum("c").cast("bigint").alias(name))
    )
    return rows.join(totals, "_row").select(*cols, name)
