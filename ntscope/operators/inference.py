"""Statements that follow from a dump and a schema of classes and predicates.

A schema is a table ``(relation, term, implied)`` with the relations ``subclass``,
``subpredicate``, ``domain`` and ``range``. Its hierarchies are closed first, so that one look at
a statement gives nearly all that follows from it. Both fixpoints are semi-naive: each round
joins only the rows that the round before added, and cycles end because nothing new is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ntscope.functions.ntriples import is_resource
from ntscope.operators.schema import TYPE
from ntscope.session import work_dir

TERMS = ["subject", "predicate", "object"]


def transitive_closure(pairs: DataFrame) -> DataFrame:
    """``(a, b)`` for every ``b`` that a chain of ``pairs (a, b)`` leads to from ``a``."""
    pairs = pairs.select("a", "b").distinct().checkpoint()
    step = pairs.select(F.col("a").alias("b"), F.col("b").alias("next"))
    known = new = pairs
    while not new.isEmpty():
        longer = new.join(step, "b").select("a", F.col("next").alias("b")).distinct()
        new = longer.join(known, ["a", "b"], "left_anti").checkpoint()
        known = known.union(new)
    return known


def _saved(rows: DataFrame) -> DataFrame:
    """The rows as a table whose size Spark knows, so that it sends a small one to every task."""
    path = work_dir(rows.sparkSession, "schema_rules", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _relation(schema: DataFrame, name: str) -> DataFrame:
    return schema.where(F.col("relation") == name).select(F.col("term").alias("a"), F.col("implied").alias("b"))


def _then(first: DataFrame, second: DataFrame) -> DataFrame:
    """``first`` with what ``second`` adds to its ends."""
    return first.union(first.join(second.toDF("b", "next"), "b").select("a", F.col("next").alias("b")))


def closed_rules(schema: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each predicate and each class implies, one row per predicate ``(predicate, predicates,
    domains, ranges)`` and per class ``(object, classes)``."""
    classes = transitive_closure(_relation(schema, "subclass"))
    predicates = transitive_closure(_relation(schema, "subpredicate"))
    implied = predicates.withColumn("role", F.lit("predicate"))
    for role in ("domain", "range"):
        own = _relation(schema, role)
        inherited = predicates.join(own.toDF("b", "class"), "b").select("a", F.col("class").alias("b"))
        implied = implied.union(_then(own.union(inherited), classes).withColumn("role", F.lit(role)))
    of_role = lambda role: F.collect_set(F.when(F.col("role") == role, F.col("b")))
    by_predicate = implied.groupBy(F.col("a").alias("predicate")).agg(
        of_role("predicate").alias("predicates"), of_role("domain").alias("domains"), of_role("range").alias("ranges")
    )
    by_class = classes.groupBy(F.col("a").alias("object")).agg(F.collect_set("b").alias("classes"))
    return _saved(by_predicate), _saved(by_class)


def _statement(subject: Column | str, predicate: Column | str, obj: Column | str) -> Column:
    parts = (F.col(p) if isinstance(p, str) else p for p in (subject, predicate, obj))
    return F.struct(*(p.alias(name) for p, name in zip(parts, TERMS)))


def consequences(triples: DataFrame, by_predicate: DataFrame, by_class: DataFrame, type_predicate: str = TYPE) -> DataFrame:
    """Distinct statements that follow from a single one of ``triples``."""
    of_type = F.lit(type_predicate)
    ranges = F.when(is_resource(F.col("object")), F.col("ranges")).otherwise(F.array().cast("array<string>"))
    from_predicates = triples.join(by_predicate, "predicate").select(
        F.inline(
            F.concat(
                F.transform("predicates", lambda q: _statement("subject", q, "object")),
                F.transform("domains", lambda c: _statement("subject", of_type, c)),
                F.transform(ranges, lambda c: _statement("object", of_type, c)),
            )
        )
    )
    from_classes = triples.where(F.col("predicate") == of_type).join(by_class, "object").select(
        F.inline(F.transform("classes", lambda c: _statement("subject", of_type, c)))
    )
    return from_predicates.union(from_classes).distinct()


def infer(triples: DataFrame, schema: DataFrame, type_predicate: str = TYPE) -> DataFrame:
    """The statements that follow from ``triples`` and ``schema`` and are not among ``triples``, each once.

    New statements are compared only with those of predicates that a rule can
    produce, which leaves most of a dump out of every join.
    """
    by_predicate, by_class = closed_rules(schema)
    new = triples.select(*TERMS)
    produced = by_predicate.select(F.explode("predicates").alias("predicate"))
    produced = _saved(produced.union(produced.sparkSession.createDataFrame([(type_predicate,)], "predicate string")).distinct())
    known = new.join(produced, "predicate", "left_semi").select(*TERMS).distinct().checkpoint()
    found = known.limit(0)
    while True:
        new = consequences(new, by_predicate, by_class, type_predicate).join(known, TERMS, "left_anti").checkpoint()
        if new.isEmpty():
            return found
        known, found = known.union(new), found.union(new)
