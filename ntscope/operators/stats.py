"""Counting statistics over triples.

Every function takes a DataFrame with ``subject``, ``predicate`` and
``object`` columns, whatever mode produced it, and returns a lazy aggregate.
Counts are ``bigint`` and repeated statements count each time (the input is
a bag). The grouping keys are exact strings compared byte by byte.

All aggregates here are algebraic, so Spark combines them map-side before the
shuffle: a hot key (one subject holding a tenth of the data, a blank node
recurring everywhere) collapses to one partial row per task instead of
skewing a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ntscope.functions.ntriples import term_kind
from ntscope.operators.ingest import term_positions


def term_position_counts(triples: DataFrame) -> DataFrame:
    """Per distinct term: its counts as subject, predicate and object (0 if never)."""
    pos = term_positions(triples)
    return pos.groupBy("term").agg(
        *[
            F.count_if(F.col("pos") == i).cast("bigint").alias(name)
            for i, name in enumerate(["subject_count", "predicate_count", "object_count"])
        ]
    )


def key_counts(triples: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per distinct non-null value of ``key``."""
    return (
        triples.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
    )


def predicate_counts(triples: DataFrame) -> DataFrame:
    """Statements per predicate."""
    return key_counts(triples, "predicate")


def subject_triple_counts(triples: DataFrame) -> DataFrame:
    """Statements per subject (out-degree), repeats included."""
    return key_counts(triples, "subject")


def object_counts(triples: DataFrame) -> DataFrame:
    """Statements per object."""
    return key_counts(triples, "object")


def subject_distinct_predicates(triples: DataFrame) -> DataFrame:
    """Distinct predicates per subject.

    Each task sends a subject's set of predicates once, in one shuffle.
    """
    return (
        triples.where(F.col("subject").isNotNull())
        .groupBy("subject")
        .agg(F.size(F.collect_set("predicate")).cast("bigint").alias("n"))
    )


def subject_predicate_counts(triples: DataFrame) -> DataFrame:
    """Statements per (subject, predicate) pair."""
    return triples.groupBy("subject", "predicate").agg(F.count(F.lit(1)).alias("n"))


def predicate_profile(triples: DataFrame) -> DataFrame:
    """Per predicate: statements and distinct subjects and objects."""
    return triples.groupBy("predicate").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_distinct("subject").alias("distinct_subjects"),
        F.count_distinct("object").alias("distinct_objects"),
    )


def characteristic_sets(triples: DataFrame) -> DataFrame:
    """Subjects grouped by their exact predicate set.

    One shuffle on subject builds each subject's sorted predicate set (the set
    is merged map-side, so a hot subject sends a handful of predicates); a
    second shuffle groups the sets.
    """
    per_subject = triples.groupBy("subject").agg(
        F.array_sort(F.collect_set("predicate")).alias("predicates"),
        F.count(F.lit(1)).alias("statements"),
    )
    return per_subject.groupBy("predicates").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.sum("statements").cast("bigint").alias("statements"),
    )


def term_kind_counts(triples: DataFrame) -> DataFrame:
    """Statement terms per (position, kind): 'iri', 'blank' or 'literal'."""
    pos = term_positions(triples)
    return (
        pos.select(F.col("pos").cast("int").alias("pos"), term_kind(F.col("term")).alias("kind"))
        .groupBy("pos", "kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def degree_histogram(subject_counts: DataFrame) -> DataFrame:
    """How many subjects have each statement count."""
    return subject_counts.groupBy("n").agg(F.count(F.lit(1)).alias("subjects"))


def multi_position_terms(stats: DataFrame) -> DataFrame:
    """Terms with a positive count in at least two of the three positions."""
    used = sum(
        (F.col(c) > 0).cast("int") for c in ["subject_count", "predicate_count", "object_count"]
    )
    return stats.where(used >= 2)


def duplicate_statements(triples: DataFrame) -> DataFrame:
    """Statements occurring more than once, with occurrence and file counts."""
    return (
        triples.groupBy("subject", "predicate", "object")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.size(F.collect_set("file_name")).cast("bigint").alias("files"),
        )
        .where(F.col("occurrences") > 1)
    )
