"""Estimates stay within their stated error of the exact values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ntscope.operators import approx, stats
from ntscope.plans.tables import statements


def test_distinct_estimates(spark, small_dir):
    st = statements(spark, small_dir)
    est = approx.approx_distinct_terms(st).first()
    exact = {
        "subjects": st.select("subject").distinct().count(),
        "predicates": st.select("predicate").distinct().count(),
        "objects": st.select("object").distinct().count(),
    }
    exact["terms"] = (
        st.select(F.explode(F.array("subject", "predicate", "object"))).distinct().count()
    )
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.02 * v, (k, est[k], v)


def test_distinct_per_group(spark, small_dir):
    st = statements(spark, small_dir)
    est = {r.predicate: r.distinct_subjects
           for r in approx.approx_distinct_per_group(st, "predicate", "subject", "distinct_subjects").collect()}
    exact = {r.predicate: r.n for r in st.groupBy("predicate").agg(F.count_distinct("subject").alias("n")).collect()}
    assert set(est) == set(exact)
    for p, v in exact.items():
        assert abs(est[p] - v) <= (1 if v <= 100 else 0.05 * v), (p, est[p], v)


def test_heavy_hitters_on_skewed_keys(spark):
    rnd = random.Random(3)
    keys = ["hot"] * 3000 + ["warm"] * 150 + [f"k{rnd.randrange(5000)}" for _ in range(7000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "subject string").repartition(7)
    total = len(keys)
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    got = {r.subject: r.n for r in approx.heavy_hitters(df, "subject", 0.01, 0.001).collect()}
    for k, c in exact.items():
        if c >= 0.01 * total:
            assert k in got
    for k, n in got.items():
        assert exact[k] >= 0.009 * total
        assert abs(n - exact[k]) <= 0.001 * total


def test_quantiles(spark, small_dir):
    counts = stats.subject_triple_counts(statements(spark, small_dir))
    values = sorted(r.n for r in counts.collect())
    m = len(values)
    got = {r.quantile: r.n for r in approx.count_quantiles(counts, [0.5, 0.9, 0.99, 1.0]).collect()}
    assert got[1.0] == values[-1]
    for q in (0.5, 0.9, 0.99):
        lo = values.index(got[q]) + 1
        hi = m - values[::-1].index(got[q])
        assert lo - 0.01 * m <= q * m <= hi + 0.01 * m
