"""Comparison of two releases of a dump whose blank nodes carry different labels.

Blank nodes of both releases get colours. All start alike, and each round a node's new colour is
a digest of the statements that hold it, with the colours of the blank nodes at their other ends.
Once a round separates no more nodes, equal colours mean that the nodes' surroundings are alike
however far one looks, cycles included. Statements then correspond if they agree after every
blank node is replaced by its colour.

Digests of a node's statements are combined by exclusive or, within tasks first, so that a blank
node with very many statements is one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERMS = ["subject", "predicate", "object"]


def is_blank(term: Column) -> Column:
    return term.startswith("_:")


def _digest(*parts: Column | str) -> list[Column]:
    """Two independent 64-bit hashes of the parts."""
    return [F.xxhash64(F.lit(seed), *parts) for seed in (1, 2)]


def _combined(rows: DataFrame) -> DataFrame:
    """Both hashes of each node's distinct statements, combined."""
    return rows.distinct().groupBy("release", "node").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))


def blank_node_colours(statements: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """``(release, node, colour)`` for every blank node of ``statements (release, subject, predicate, object)``.

    ``max_rounds`` only guards against a non-terminating loop.
    """
    ends = [("subject", "object"), ("object", "subject")]
    held = [
        statements.where(is_blank(F.col(own))).select(
            "release", F.col(own).alias("node"), F.lit(own).alias("place"), "predicate", F.col(other).alias("other")
        )
        for own, other in ends
    ]
    held = held[0].union(held[1])
    fixed = held.where(~is_blank(F.col("other")))
    h1, h2 = _digest("place", "predicate", "other")
    fixed = _combined(fixed.select("release", "node", h1.alias("h1"), h2.alias("h2")))
    nodes = held.select("release", "node").distinct()
    zero = F.lit(0).cast("bigint")
    base = nodes.join(fixed, ["release", "node"], "left").select(
        "release", "node", F.coalesce("h1", zero).alias("b1"), F.coalesce("h2", zero).alias("b2")
    ).checkpoint()
    links = held.where(is_blank(F.col("other"))).checkpoint()
    colours = base.select("release", "node", F.col("b1").alias("c1"), F.col("b2").alias("c2"))
    count = 0
    for _ in range(max_rounds):
        others = colours.withColumnRenamed("node", "other")
        g1, g2 = _digest("place", "predicate", "c1", "c2")
        linked = _combined(links.join(others, ["release", "other"]).select("release", "node", g1.alias("h1"), g2.alias("h2")))
        m1, m2 = _digest("b1", "b2", "h1", "h2")
        colours = base.join(linked, ["release", "node"], "left").select("release", "node", m1.alias("c1"), m2.alias("c2")).checkpoint()
        found = colours.select("c1", "c2").distinct().count()
        if found == count:
            return colours.select("release", "node", F.concat(F.hex("c1"), F.lit("-"), F.hex("c2")).alias("colour"))
        count = found
    raise RuntimeError("blank node colours did not settle")


def compare_releases(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The statements that only one release has, and the blank nodes that match several.

    Differences are ``(change, subject, predicate, object)`` with the labels of the
    statement's own release. Ambiguous nodes are ``(release, node, matches)``.
    """
    label = lambda rows, name: rows.select(*TERMS, *(F.lit(name == r).alias(r) for r in ("removed", "added")))
    has_blank = is_blank(F.col("subject")) | is_blank(F.col("object"))
    # Only statements with blank nodes need colours; the others correspond if they are equal.
    found = (
        label(old, "removed").union(label(new, "added")).groupBy(*TERMS)
        .agg(F.bool_or("removed").alias("removed"), F.bool_or("added").alias("added"))
        .where(has_blank | (F.col("removed") != F.col("added"))).checkpoint()
    )
    releases = F.array_compact(F.array(*(F.when(F.col(r), F.lit(r)) for r in ("removed", "added"))))
    found = found.select(F.explode(releases).alias("release"), *TERMS)
    keyed = found.where(has_blank)
    colours = blank_node_colours(keyed).checkpoint()
    for place in ("subject", "object"):
        names = colours.select("release", F.col("node").alias(place), F.col("colour").alias(f"{place}_key"))
        keyed = keyed.join(names, ["release", place], "left")
    keys = [F.coalesce(f"{place}_key", place).alias(f"{place}_key") for place in ("subject", "object")]
    keyed = keyed.select("release", *TERMS, *keys).checkpoint()
    key = ["subject_key", "predicate", "object_key"]
    only = lambda own, other: keyed.where(F.col("release") == own).join(
        keyed.where(F.col("release") == other).select(*key), key, "left_anti"
    )
    differences = only("removed", "added").union(only("added", "removed")).select("release", *TERMS).union(found.where(~has_blank))
    sizes = colours.groupBy("colour").agg(*(F.count_if(F.col("release") == r).alias(r) for r in ("removed", "added"))).where("removed > 0 AND added > 0")
    ambiguous = colours.join(sizes, "colour").select(
        F.when(F.col("release") == "removed", F.lit("old")).otherwise(F.lit("new")).alias("release"),
        "node", F.when(F.col("release") == "removed", F.col("added")).otherwise(F.col("removed")).alias("matches"),
    )
    return differences.select(F.col("release").alias("change"), *TERMS), ambiguous.where("matches > 1")
