"""Numbering rows in a global order without a single-task window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Instead, the rows are sorted (Spark range-partitions them, so each partition
holds one consecutive key range), ``monotonically_increasing_id`` numbers the
rows of each partition consecutively under the partition's index, and each
partition's offset is the number of rows in the partitions before it. The
offsets table has one row per partition, so broadcasting it is safe. The sorted
rows are saved first: sorted a second time for the offsets, they could fall
into other partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 1) -> DataFrame:
    """Add ``name``: the row's place in ``order`` (a total order), counting from ``start``."""
    cols = df.columns
    ranked = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    ranked = ranked.select(
        *cols,
        F.shiftright("_id", 33).alias("_pid"),
        (F.col("_id") - F.shiftleft(F.shiftright("_id", 33), 33)).alias("_local"),
    )
    sizes = ranked.groupBy("_pid").agg((F.max("_local") + 1).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return ranked.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("bigint").alias(name)
    )
