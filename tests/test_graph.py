"""Graph algorithms against plain-Python versions on small built graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ntscope.operators import graph


def _triples(spark, edges, literal_subjects=()):
    rows = [(s, "<urn:p>", o) for s, o in edges] + [(s, "<urn:name>", '"x"') for s in literal_subjects]
    return spark.createDataFrame(rows, "subject string, predicate string, object string")


def _random_edges(seed, n_nodes=60, n_edges=90):
    rnd = random.Random(seed)
    nodes = [f"<urn:n{i:03d}>" for i in range(n_nodes)] + ["_:b1", "_:b2"]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(n_edges)]
    edges += [("<urn:hub>", n) for n in nodes[:30]]  # a hub
    edges += [("<urn:self>", "<urn:self>")] * 2  # a repeated self-link
    return edges


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    edges = _random_edges(seed)
    got = {r.node: r.component for r in graph.connected_components(_triples(spark, edges, ["<urn:alone>"])).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges + [("<urn:alone>", "<urn:alone>")]:
        ra, rb = find(a), find(b)
        if ra != rb:
            lo, hi = sorted((ra, rb), key=str.encode)
            parent[hi] = lo
    assert got == {n: find(n) for n in parent}


@pytest.mark.parametrize("options", [{}, {"slice_links": 4, "tol": 1e-3}], ids=["no hubs", "hubs in slices"])
def test_pagerank(spark, options):
    edges = _random_edges(5)
    ranks = graph.pagerank(_triples(spark, edges, ["<urn:alone>"]), **options)
    got = {r.node: r.rank for r in ranks.collect()}
    nodes = sorted({x for e in edges for x in e} | {"<urn:alone>"})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    src = np.array([idx[a] for a, _ in edges])
    dst = np.array([idx[b] for _, b in edges])
    out = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        contrib = np.bincount(dst, weights=r[src] / out[src], minlength=n)
        r = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node, i in idx.items():
        assert abs(got[node] - r[i]) <= 0.01 * r[i]


@pytest.mark.parametrize("options", [{}, {"slice_links": 2}], ids=["no hubs", "hubs in slices"])
def test_pagerank_of_closed_groups_takes_few_rounds(spark, options):
    # 20 nodes lead into a node that links to itself, and a hub into a ring of two
    edges = [(f"<urn:n{i}>", "<urn:end>") for i in range(20)] + [("<urn:end>", "<urn:end>")]
    edges += [("<urn:hub>", f"<urn:m{i}>") for i in range(4)] + [(f"<urn:m{i}>", "<urn:r0>") for i in range(4)]
    edges += [("<urn:r0>", "<urn:r1>"), ("<urn:r1>", "<urn:r0>")]
    got = {r.node: r.rank for r in graph.pagerank(_triples(spark, edges), max_rounds=24, **options).collect()}
    base = 0.15 / len(got)  # no node lacks links here
    end = (base + 20 * 0.85 * base) / 0.15
    assert abs(got["<urn:end>"] - end) <= 1e-4 * end
    given = base + 4 * 0.85 * (base + 0.85 * base / 4)
    r0 = (given + 0.85 * base) / (1 - 0.85**2)
    assert abs(got["<urn:r0>"] - r0) <= 1e-4 * r0
