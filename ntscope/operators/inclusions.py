"""Predicates whose values mostly occur under another predicate too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_inclusions(triples: DataFrame, least: float = 0.5) -> DataFrame:
    """``(predicate, contained_in, value_count, shared)`` where at least ``least`` of the values are shared.

    Every value is first given the set of predicates that have it. A dump has
    few distinct sets, so pairs of predicates are formed once per set and not per value.
    """
    sets = (
        triples.groupBy("object").agg(F.array_sort(F.collect_set("predicate")).alias("predicates"))
        .groupBy("predicates").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    each = sets.select("predicates", F.explode("predicates").alias("predicate"), "n")
    counts = each.groupBy("predicate").agg(F.sum("n").alias("value_count"))
    shared = each.select("predicate", F.explode("predicates").alias("contained_in"), "n").where("predicate != contained_in").groupBy("predicate", "contained_in").agg(F.sum("n").alias("shared"))
    return shared.join(counts, "predicate").where(F.col("shared") >= F.col("value_count") * least).select("predicate", "contained_in", "value_count", "shared")
