"""Hard negatives, shards and fill-in-the-middle examples against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ntscope.llm import fill_in_middle as fim
from ntscope.llm import hard_negatives, sharding

VECTORS = "vec_id bigint, embedding array<float>, label int, score string, place int"
DOCS = "doc_id bigint, text string, source string, lang string, n_chars bigint, size string, shard string"


def made_up_vectors() -> list[tuple]:
    rnd = np.random.default_rng(3)
    centre = rnd.normal(size=6)
    rows = []
    for i in range(400):
        vector = rnd.normal(size=6) if i % 3 else centre + rnd.normal(size=6) / 9
        rows.append((i, (vector / np.linalg.norm(vector)).tolist(), int(rnd.integers(4)) if i % 5 else 0, "s", 1))
    rows += [(900 + i, rows[20][1], 1 + i % 2, "s", 1) for i in range(40)]  # many equal vectors
    return rows + [
        (1000, None, 1, "s", 1), (1010, rows[0][1], None, "s", 1), (1020, [0.0] * 6, 1, "s", 1), (1030, [math.nan] + [0.0] * 5, 1, "s", 1),
        (1040, [None] + [0.1] * 5, 1, "s", 1), (1050, [math.inf] * 6, 1, "s", 1), (1060, [0.5, -0.5], 2, "s", 1), (1070, rows[30][1], 9, "s", 1),
    ]


def plain_hard_negatives(rows: list[tuple]) -> list[tuple]:
    sound = [(i, v, l) for i, v, l, *_ in rows if l is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    sound = [(i, [math.floor(256 * x) for x in v] + [0] * (6 - len(v)), l) for i, v, l in sound]
    found = []
    for a, vector, label in (r for r in sound if r[0] % 10 == 0):
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, v, l in sound if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            inside = [(n, i) for n, i, l in ranked if l != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            found += [(a, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(inside)]
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 7])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "WAITING", 50)
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, block=block)
    assert sorted(map(tuple, got.collect())) == plain_hard_negatives(rows)


def test_no_anchors(spark):
    vectors = spark.createDataFrame(made_up_vectors(), VECTORS)
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(None).cast("boolean")).isEmpty()
    assert hard_negatives.mine_hard_negatives(vectors.where("false"), F.lit(True)).isEmpty()


def test_no_score_lies_outside_its_bounds():
    rnd = np.random.default_rng(5)
    vectors = np.floor(rnd.normal(size=(600, 8)) * 100)
    vectors[300:] = np.floor(vectors[7] + rnd.normal(size=(300, 8)))
    lengths = np.linalg.norm(vectors, axis=1)
    angles = hard_negatives.angles_to(hard_negatives.reference_directions(vectors, 4), vectors, lengths)
    rows = hard_negatives.Rows(np.arange(600), np.zeros(600), vectors, angles, lengths)
    close = hard_negatives.Rows(*(getattr(rows, n)[300:400] for n in ("ids", "labels", "vectors", "angles", "lengths")))
    below, above = hard_negatives.score_bounds(rows, close)
    products = vectors @ close.vectors.T
    assert (below <= products.min(axis=1)).all() and (products.max(axis=1) <= above).all()
    assert (above[300:] < 1.3 * products[300:].max(axis=1)).all() and (above < products.max()).any()


@pytest.mark.parametrize("size", [3, 5000, 2**30], ids=["single", "double", "whole"])
def test_scores_are_exact(size):
    a = np.array([[size, size - 1, -1]])
    assert hard_negatives.scores(a, a, float(size) ** 2 * 2).tolist() == [[size**2 + (size - 1) ** 2 + 1]]


def made_up_documents(copies: int) -> list[tuple]:
    rnd = random.Random(11)
    rows = []
    for i in range(1500):
        text = "é" + "word " * int(rnd.expovariate(1 / 60))
        rows.append((i, f"{text}{i // 2}", rnd.choice(["hot", "hot", "a", "b", None]), rnd.choice(["en", "de"]), len(text) if i % 9 else None, "s", "t"))
    rows += [(2000 + i, "copied text " * 20, f"s{i % 5}", "en", 240, "s", "t") for i in range(copies)]
    return rows + [(None, None, None, None, None, None, None), (5000, "", "a", "en", 0, "s", "t"), (5000, "", "a", "en", 0, "s", "t")]


@pytest.mark.parametrize("copies", [3, 1500], ids=["few copies", "copies beyond a shard"])
def test_shards(spark, copies):
    rows = made_up_documents(copies)
    got = sharding.shard_documents(spark.createDataFrame(rows, DOCS).repartition(4), 8).collect()
    sizes = sorted((r[0] is not None, r[0] or 0, len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.size, r.text_crc32) for r in got) == sizes
    held, slots, homes = [0] * 8, [[] for _ in range(8)], {}
    for r in got:
        held[r.shard] += r.size
        slots[r.shard].append((r.slot, r.doc_id or -1))
        homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert max(held) < 1.02 * min(held)
    for own in slots:
        assert [s for s, _ in sorted(own)] == list(range(len(own))) and sorted(own) == sorted(own, key=lambda x: (x[1], x[0]))
    crowd = zlib.crc32(("copied text " * 20).encode())
    assert all(len(shards) == 1 for crc, shards in homes.items() if crc != crowd)
    fill = copies * 256 / (sum(held) / 8)
    assert math.ceil(fill) <= len(homes[crowd]) <= math.ceil(fill) + 1


def test_shards_follow_the_metadata(spark):
    # Two sources of equal weight and many light texts: the first cut parts the sources.
    rows = [(i, f"text {i}", "ab"[i % 2], "en", 10, "s", "t") for i in range(4000)]
    got = sharding.shard_documents(spark.createDataFrame(rows, DOCS), 4).collect()
    mixed = {s: {r.doc_id % 2 for r in got if r.shard == s} for s in range(4)}
    assert all(len(kinds) == 1 for kinds in mixed.values())


def test_shards_of_nothing(spark):
    assert sharding.shard_documents(spark.createDataFrame([], DOCS), 4).isEmpty()
    [one] = sharding.shard_documents(spark.createDataFrame([(1, None, None, None, None, None, None)], DOCS), 4).collect()
    assert (one.size, one.slot) == (16, 0)


TEXTS = [None, "", "a", "Two words", "x" * 70_000, "a b\n" * 40_000, "é1" * 30_000 + "abc " * 9_000, "holds <S> itself", "<P", "<<P>", "1<S", "KK ſ straße", "\U0001f600 ab"]


def test_fill_in_middle(spark):
    texts = TEXTS + [f"{t} <" for t in ("some words", "and <P")] * 20
    rows = spark.createDataFrame([(i, t, "f", 1) for i, t in enumerate(texts)] + [(None, "no id", "f", 1)], "doc_id bigint, text string, form string, n int")
    made = fim.fill_in_middle(rows).withColumn("restored", fim.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(texts) + 1
    forms = set()
    for r in made:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        ends = [m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        assert r.n == len(ends) and r.restored == text
        forms.add(r.form)
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            assert tuple(r)[2:6] == ("plain", None, None, text)
            continue
        a, b = ([0, *ends][u] for u in sorted((h1 % (r.n + 1), h2 % (r.n + 1))))
        parts = text[:a], text[a:b], text[b:]
        expected = "<S>{2}<P>{0}<M>{1}" if h4 % 100 < 20 else "<P>{0}<S>{2}<M>{1}"
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("spm" if h4 % 100 < 20 else "psm", a, b - a, expected.format(*parts))
    assert forms == {"plain", "spm", "psm"}
    assert fim.fill_in_middle(rows.where("false")).isEmpty()


def test_every_kind_of_container_selects_offsets():
    rnd = np.random.default_rng(1)
    sparse, dense, runs = rnd.random(90_000) < 0.01, rnd.random(90_000) < 0.5, np.arange(90_000) % 1000 < 900
    kinds = set()
    for marks in (sparse, dense, runs, np.zeros(5, bool)):
        offsets = fim.OffsetSet(marks)
        kinds |= {type(c).__name__ for c in offsets.containers}
        places = np.flatnonzero(marks)
        assert len(offsets) == len(places)
        assert all(offsets.select(k) == places[k] for k in range(0, len(places), 97))
    assert kinds == {"ArrayContainer", "BitmapContainer", "RunContainer"}
