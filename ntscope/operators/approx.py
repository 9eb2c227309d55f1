"""One-pass estimates for very large dumps.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``). The
  sketches are small, merge map-side, and are exact for small sets (the
  sketch keeps a list of hashes until it fills), and a union of sketches
  estimates the distinct count of the union of sets.
* Heavy hitters use Misra-Gries summaries, which are mergeable: each task
  keeps at most ``capacity`` counters for its rows, and the summaries of all
  tasks are added. Every count is under-estimated by at most T/(capacity+1)
  overall, where T is the row count, so the shuffle carries
  ``capacity`` rows per task whatever the data size.
* Quantiles of per-key counts use ``percentile_approx``, whose rank error is
  at most M/accuracy for M values.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_terms(triples: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct subjects, predicates, objects and terms, in one aggregation."""
    sk = triples.agg(
        F.hll_sketch_agg("subject", lg_k).alias("s"),
        F.hll_sketch_agg("predicate", lg_k).alias("p"),
        F.hll_sketch_agg("object", lg_k).alias("o"),
    )
    return sk.select(
        F.hll_sketch_estimate("s").cast("double").alias("subjects"),
        F.hll_sketch_estimate("p").cast("double").alias("predicates"),
        F.hll_sketch_estimate("o").cast("double").alias("objects"),
        F.hll_sketch_estimate(F.hll_union(F.hll_union("s", "p"), "o")).cast("double").alias("terms"),
    )


def approx_distinct_per_group(
    df: DataFrame, group: str, col: str, name: str, lg_k: int = 14
) -> DataFrame:
    """Per ``group``, the estimated number of distinct ``col`` values."""
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double").alias(name)
    )


def _misra_gries(key: str, capacity: int):
    def summarize(batches):
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            keys = pdf[key]
            total += len(keys)
            counts = keys.value_counts(dropna=True)
            counters = counts if counters.empty else counters.add(counts, fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({key: counters.index.astype(object), "c": counters.values.astype("int64")})
        out["is_total"] = False
        tail = pd.DataFrame({key: [None], "c": [total], "is_total": [True]})
        yield pd.concat([out, tail], ignore_index=True)

    return summarize


def heavy_hitters(df: DataFrame, key: str, share: float, error: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with counts within ``error`` of the total.

    Every key with a true share of at least ``share`` is returned, no key
    below ``share - error`` is, and the estimates are low by at most
    ``error / 2`` of the total.
    """
    capacity = int(math.ceil(2.0 / error))
    eps = 1.0 / (capacity + 1)
    summaries = df.select(key).mapInPandas(
        _misra_gries(key, capacity), f"{key} string, c long, is_total boolean"
    )
    # the merged summaries hold at most ``capacity`` keys per task; saving
    # them lets the total and the final filter read them without a second
    # pass over the input
    merged = summaries.groupBy("is_total", key).agg(F.sum("c").alias("n")).checkpoint()
    total = merged.where("is_total").agg(F.sum("n")).scalar()
    return merged.where(
        ~F.col("is_total") & (F.col("n") >= F.lit(share - eps) * total)
    ).select(key, F.col("n").cast("bigint").alias("n"))


def count_quantiles(
    counts: DataFrame, quantiles: list[float], accuracy: int = 10000
) -> DataFrame:
    """One row per quantile of the ``n`` column; the quantile 1.0 is the exact maximum."""
    inner = [q for q in quantiles if q < 1.0]
    agg = counts.agg(
        F.percentile_approx("n", inner, accuracy).alias("qs") if inner else F.lit(None).alias("qs"),
        F.max("n").alias("mx"),
    )
    items = [
        F.struct(
            F.lit(float(q)).alias("quantile"),
            (F.col("mx") if q >= 1.0 else F.col("qs")[inner.index(q)]).cast("bigint").alias("n"),
        )
        for q in quantiles
    ]
    return agg.select(F.inline(F.array(*items)))
