"""Inference, release comparison, graph measures and schema findings against plain-Python versions."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ntscope.operators import identifying, inclusions, releases, sampling, schema
from ntscope.plans import resource_store
from ntscope.sources import fs

TRIPLES = "subject string, predicate string, object string"
TYPE = "<urn:type>"


def made_up(seed: int, nodes: int = 40, count: int = 150) -> list[tuple[str, str, str]]:
    """Random statements with a hub, self-links, repeats, literals, blank nodes and typed resources."""
    rnd = random.Random(seed)
    names = [f"<urn:n{i}>" for i in range(nodes)] + ["_:a", "_:b", "_:c"]
    rows = [(rnd.choice(names), f"<urn:p{rnd.randrange(4)}>", rnd.choice([*names, '"x"', '"y"@en', '"y"@EN'])) for _ in range(count)]
    rows += [("<urn:hub>", "<urn:p0>", n) for n in names] + [("<urn:self>", "<urn:p1>", "<urn:self>")]
    rows += [(n, TYPE, f"<urn:C{rnd.randrange(3)}>") for n in names] + [(names[0], TYPE, '"no class"')]
    return rows + rows[:20]


@pytest.fixture()
def few_broadcasts(spark):
    """Only joins that ask for it send a table to every task, as with large tables."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIPLES).repartition(3)


def is_resource(term: str) -> bool:
    return not term.startswith('"')


def neighbours(rows) -> dict[str, set[str]]:
    found = defaultdict(set)
    for s, _, o in rows:
        if is_resource(o) and s != o:
            found[s].add(o)
            found[o].add(s)
    return found


SCHEMA = [
    ("subclass", "<urn:C0>", "<urn:C1>"), ("subclass", "<urn:C1>", "<urn:D>"), ("subclass", "<urn:D>", "<urn:C1>"), ("subclass", "<urn:D>", "<urn:E>"),
    ("subpredicate", "<urn:p0>", "<urn:p1>"), ("subpredicate", "<urn:p1>", "<urn:q>"), ("subpredicate", "<urn:q>", "<urn:p1>"), ("subpredicate", "<urn:p2>", TYPE),
    ("domain", "<urn:q>", "<urn:C0>"), ("range", "<urn:p1>", "<urn:F>"), ("range", TYPE, "<urn:Class>"), ("domain", "<urn:p3>", "<urn:C2>"),
]


def plain_inference(rows) -> set[tuple]:
    dump = known = set(rows)
    while True:
        new = set()
        for (s, p, o), (relation, term, implied) in itertools.product(known, SCHEMA):
            if relation == "subclass" and p == TYPE and o == term:
                new.add((s, TYPE, implied))
            elif p == term and relation == "subpredicate":
                new.add((s, implied, o))
            elif p == term and relation == "domain":
                new.add((s, TYPE, implied))
            elif p == term and relation == "range" and is_resource(o):
                new.add((o, TYPE, implied))
        if new <= known:
            return known - dump
        known = known | new


def plain_changes(old, new) -> set[tuple]:
    """Differences under the largest matching of blank nodes, found by striking out pairs that fail."""
    old, new = set(old), set(new)
    blank = lambda rows: {t for r in rows for t in (r[0], r[2]) if t.startswith("_:")}
    pairs = set(itertools.product(blank(old), blank(new)))
    same = lambda a, b: (a, b) in pairs if a.startswith("_:") and b.startswith("_:") else a == b
    fits = lambda r, q: r[1] == q[1] and same(r[0], q[0]) and same(r[2], q[2])
    holds = lambda a, b, rows, others, turn: all(
        any(q[place] == b and fits(*((r, q) if turn else (q, r))) for q in others) for place in (0, 2) for r in rows if r[place] == a
    )
    while failing := {(a, b) for a, b in pairs if not (holds(a, b, old, new, True) and holds(b, a, new, old, False))}:
        pairs -= failing
    return {("removed", *r) for r in old if not any(fits(r, q) for q in new)} | {("added", *q) for q in new if not any(fits(r, q) for r in old)}


def relabelled(rows):
    other = lambda t: f"_:x{hash(t) % 1000}{t[2:]}" if t.startswith("_:") else t
    return [(other(s), p, other(o)) for s, p, o in rows]


# Made-up blank nodes: a cycle, a chain, two alike and one of its own.
BLANK = [
    ("_:r1", "<urn:next>", "_:r2"), ("_:r2", "<urn:next>", "_:r1"), ("_:c1", "<urn:next>", "_:c2"), ("_:c2", "<urn:next>", "_:c3"), ("_:c3", "<urn:v>", '"end"'),
    ("_:t1", "<urn:v>", '"twin"'), ("_:t2", "<urn:v>", '"twin"'), ("<urn:a>", "<urn:knows>", "_:t1"), ("<urn:a>", "<urn:knows>", "_:t2"), ("<urn:a>", "<urn:v>", '"1"'),
]


@pytest.mark.parametrize("drop_old,drop_new", [((), ()), ((4,), ()), ((), (7, 9)), ((1, 5), (3,))])
def test_releases_differ_as_the_largest_matching_says(spark, drop_old, drop_new):
    old = [r for i, r in enumerate(BLANK) if i not in drop_old]
    new = relabelled([r for i, r in enumerate(BLANK) if i not in drop_new])
    changes, ambiguous = releases.compare_releases(frame(spark, old), frame(spark, new + new[:2]))
    got = list(map(tuple, changes.collect()))
    assert len(got) == len(set(got)) and set(got) == plain_changes(old, new)
    if not drop_old and not drop_new:
        assert got == []
        # The two nodes of the ring are as alike as the twins.
        assert {r.node for r in ambiguous.where("release = 'old'").collect()} == {"_:r1", "_:r2", "_:t1", "_:t2"}


@pytest.mark.parametrize("seed", [3, 4])
def test_releases_of_random_dumps(spark, seed):
    rows = [r for r in made_up(seed, 12, 40) if r[0] != "<urn:hub>"]
    old, new = rows[3:], relabelled(rows[:-25])
    changes, _ = releases.compare_releases(frame(spark, old), frame(spark, new))
    assert set(map(tuple, changes.collect())) == plain_changes(old, new)


def test_only_statements_with_blank_nodes_need_colours(spark, monkeypatch):
    old, new = made_up(1), relabelled(made_up(1)[5:])
    coloured, colours = [], releases.blank_node_colours
    monkeypatch.setattr(releases, "blank_node_colours", lambda rows: coloured.extend(rows.collect()) or colours(rows))
    changes, _ = releases.compare_releases(frame(spark, old), frame(spark, new))
    assert {tuple(r) for r in changes.collect()} == plain_changes(old, new)
    assert coloured and all("_:" in r.subject + r.object for r in coloured)


def test_links_of_a_hub_stay_spread_over_tasks(spark, few_broadcasts):
    triples = frame(spark, made_up(4))
    rows = schema.class_link_summary(triples, TYPE, hub_links=20)
    assert "BroadcastHashJoin" in plan(rows)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, schema.class_link_summary(triples, TYPE).collect()))


def test_value_inclusions(spark):
    rows = made_up(8)
    values = defaultdict(set)
    for _, p, o in rows:
        values[p].add(o)
    expected = {(a, b, len(values[a]), len(values[a] & values[b])) for a, b in itertools.permutations(values, 2) if 2 * len(values[a] & values[b]) >= len(values[a])}
    assert set(map(tuple, inclusions.value_inclusions(frame(spark, rows)).collect())) == expected and expected


def test_identifying_predicates(spark):
    rnd = random.Random(9)
    people = [f"<urn:n{i}>" for i in range(24)]
    rows = [(n, TYPE, f"<urn:C{i % 2}>") for i, n in enumerate(people)] + [("<urn:one>", TYPE, "<urn:Lone>"), ("<urn:one>", "<urn:p0>", '"x"')]
    for n, (p, kinds) in itertools.product(people, enumerate((3, 4, 5, 30, 4))):
        rows += [(n, f"<urn:p{p}>", f'"{rnd.randrange(kinds)}"') for _ in range(rnd.choice([0, 1, 1, 1, 2]) if p < 4 else rnd.random() < 0.3)]
    objects = defaultdict(set)
    for s, p, o in rows:
        objects[s, p].add(o)
    expected = set()
    for name in ("<urn:C0>", "<urn:C1>", "<urn:Lone>"):
        members = {s for s, p, o in rows if (p, o) == (TYPE, name)}
        keys = []
        for size in range(1, 6):
            for some in itertools.combinations([f"<urn:p{i}>" for i in range(5)], size):
                seen = [tuple(frozenset(objects[m, p]) for p in some) for m in members if all((m, p) in objects for p in some)]
                if len(seen) >= max(2, len(members) / 4) and len(set(seen)) == len(seen) and not any(set(k) < set(some) for k in keys):
                    keys.append(some)
                    expected.add((name, some, len(seen)))
    got = identifying.identifying_predicates(frame(spark, rows + rows[:9]), type_predicate=TYPE).collect()
    assert {(r["class"], tuple(r.predicates), r.instances) for r in got} == expected
    assert len({len(k) for _, k, _ in expected}) > 1 and len(got) == len(expected)


def test_large_classes_stay_spread_over_tasks(spark, few_broadcasts):
    members = spark.createDataFrame([("<urn:C>", {"<urn:p>": (1, 2)})], "class string, values map<string,struct<h1:bigint,h2:bigint>>")
    rows = identifying.tested(members, spark.createDataFrame([("<urn:C>", ["<urn:p>"])], identifying.SETS))
    assert "BroadcastHashJoin" in plan(rows)
    assert [tuple(r) for r in rows.collect()] == [("<urn:C>", ["<urn:p>"], 1, True)]


def test_sample_stands_for_the_class(spark):
    rows = [(f"<urn:n{i}>", TYPE, "<urn:Big>") for i in range(300)] + [(f"<urn:n{i}>", "<urn:p>", f'"{k}"') for i in range(300) for k in range(i % 7)]
    rows += [("<urn:n0>", "<urn:p>", '"x"')] * 400 + [("<urn:n1>", TYPE, "<urn:Small>")]
    triples = frame(spark, rows).checkpoint()
    draw = lambda rows, seed: sorted(map(tuple, sampling.class_sample(rows, 40, seed, TYPE).collect()))
    first = draw(triples, 1)
    assert first == draw(triples.repartition(7), 1) != draw(triples, 2)
    assert [r for r in first if r[0] == "<urn:Small>"] == [("<urn:Small>", "<urn:n1>", 3, 3.0)]
    total, sums = len(rows) - 1, []
    for seed in range(12):
        big = [r for r in draw(triples, seed) if r[0] == "<urn:Big>"]
        assert len(big) == 40 and ("<urn:Big>", "<urn:n0>", 401, 401.0) in big
        threshold = min(r[3] for r in big)
        assert all(r[3] == max(r[2], threshold) for r in big)
        sums.append(sum(r[3] for r in big))
    assert sum(sums) / len(sums) == pytest.approx(total, rel=0.1)


def test_store_holds_every_entry_in_order(spark, scratch):
    rows = made_up(10) + [("<urn:big>", "<urn:p0>", f'"{i:05d}"') for i in range(2500)]
    store = resource_store.save_store(frame(spark, rows), scratch + "/store", "resource_store_of_a_test", 4)
    entries = defaultdict(set)
    for s, p, o in rows:
        entries[s].add((False, p, o))
        if is_resource(o):
            entries[o].add((True, p, s))
    expected = {(name, i // 1000): sorted(own)[i : i + 1000] for name, own in entries.items() for i in range(0, len(own), 1000)}
    assert {(r.resource, r.part): [tuple(e) for e in r.entries] for r in store.collect()} == expected
    again = resource_store.save_store(frame(spark, rows[:5]), scratch + "/again", "resource_store_of_a_test", 4)
    assert again.count() == len({t for s, _, o in rows[:5] for t in (s, o) if is_resource(t)})


def plan(rows) -> str:
    execution = rows._jdf.queryExecution()
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def test_stores_join_without_a_shuffle(spark, scratch):
    stores = [resource_store.save_store(frame(spark, made_up(s)), f"{scratch}/{s}", f"resource_store_{s}", 4) for s in (11, 12)]
    joined = stores[0].hint("merge").join(stores[1].withColumnRenamed("entries", "others"), "resource")
    assert "Exchange" not in plan(joined) and joined.count() > 0
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(setting, "false")  # otherwise the plan of a lookup does not name its buckets
    assert "SelectedBucketsCount: 1 out of 4" in plan(stores[0].where(F.col("resource") == "<urn:hub>"))
    spark.conf.unset(setting)
