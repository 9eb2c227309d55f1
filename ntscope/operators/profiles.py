"""Profiles of a dump's literals, vocabularies and links.

These are the usual descriptive statistics of a knowledge-base dump beyond
plain term counts: which languages and datatypes each predicate's literals
carry and how long they are, which vocabularies (IRI namespaces) the
predicates come from, which hosts link to which, and which referenced
resources the dump never describes.

Each profile is one aggregation whose partial counts Spark combines map-side
before the shuffle, so a hot predicate or object is one partial row per task.
The literal annotations are cut from the end of the term, so long literals
cost no regex pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ntscope.functions.ntriples import (
    iri_host,
    iri_namespace,
    literal_datatype,
    literal_form,
    literal_language,
    literal_length,
)
from ntscope.operators.stats import predicate_counts


def literal_language_profile(triples: DataFrame) -> DataFrame:
    """Statements per predicate, literal form and language of literal objects.

    ``form`` is 'language', 'datatype' or 'plain'; ``language`` is the
    lower-case tag for 'language' rows and null otherwise, so untagged and
    typed literals are counted apart from every language.
    """
    obj = F.col("object")
    return (
        triples.where(obj.startswith('"'))
        .select(
            "predicate",
            literal_form(obj).alias("form"),
            literal_language(obj).alias("language"),
        )
        .groupBy("predicate", "form", "language")
        .agg(F.count(F.lit(1)).alias("statements"))
    )


def datatype_profile(triples: DataFrame) -> DataFrame:
    """Statements and distinct values per predicate and datatype of typed literals."""
    typed = triples.select("predicate", "object", literal_datatype(F.col("object")).alias("datatype"))
    return (
        typed.where(F.col("datatype").isNotNull())
        .groupBy("predicate", "datatype")
        .agg(
            F.count(F.lit(1)).alias("statements"),
            F.count_distinct("object").alias("distinct_values"),
        )
    )


def vocabulary_usage(triples: DataFrame) -> DataFrame:
    """Per predicate namespace: statements and distinct predicates.

    Predicates are counted first (one partial row per predicate and task),
    so the second grouping sees one row per predicate only.
    """
    per_predicate = predicate_counts(triples)
    return per_predicate.groupBy(iri_namespace(F.col("predicate")).alias("namespace")).agg(
        F.sum("n").cast("bigint").alias("statements"),
        F.count(F.lit(1)).alias("predicates"),
    )


def dangling_references(triples: DataFrame) -> DataFrame:
    """IRI objects that never occur as a subject, with their occurrence counts.

    Subjects and objects go through one grouping by term: each occurrence
    carries 1 when it is an object and 0 when it is a subject, so a term's
    sum is its object count and its minimum is 1 only if it is never a
    subject. There is no join, and a hot subject or object collapses map-side.
    """
    uses = F.array(
        F.struct(F.col("subject").alias("term"), F.lit(0).alias("as_object")),
        F.struct(F.col("object").alias("term"), F.lit(1).alias("as_object")),
    )
    iris = triples.select(F.inline(uses)).where(F.col("term").startswith("<"))
    return (
        iris.groupBy("term")
        .agg(
            F.sum("as_object").cast("bigint").alias("occurrences"),
            F.min("as_object").alias("only_object"),
        )
        .where(F.col("only_object") == 1)
        .select(F.col("term").alias("object"), "occurrences")
    )


def literal_length_profile(triples: DataFrame) -> DataFrame:
    """Per predicate with literal objects: their count and lexical lengths.

    Lengths are characters between the quotes, escapes counted as written.
    """
    lengths = triples.select("predicate", literal_length(F.col("object")).alias("len"))
    return (
        lengths.where(F.col("len").isNotNull())
        .groupBy("predicate")
        .agg(
            F.count(F.lit(1)).alias("literals"),
            F.min("len").alias("min_length"),
            F.max("len").alias("max_length"),
            F.avg("len").alias("avg_length"),
        )
    )


def linkset_counts(triples: DataFrame) -> DataFrame:
    """Links between hosts: statements whose subject and object IRIs have different hosts.

    Per (subject host, object host): the link statements and their distinct
    predicates, the link sets a dump publishes to other data sets. The
    distinct count is de-duplicated map-side on (hosts, predicate) before
    the shuffle, so a hot host pair sends one row per predicate and task.
    """
    # the hosts come out of a generator, so the optimizer cannot copy the
    # host regex into the filter below and each term is matched once
    item = F.struct(
        iri_host(F.col("subject")).alias("subject_host"),
        iri_host(F.col("object")).alias("object_host"),
        F.col("predicate").alias("predicate"),
    )
    hosts = triples.select(F.inline(F.array(item)))
    return (
        hosts.where(
            F.col("subject_host").isNotNull()
            & F.col("object_host").isNotNull()
            & (F.col("subject_host") != F.col("object_host"))
        )
        .groupBy("subject_host", "object_host")
        .agg(
            F.count(F.lit(1)).alias("statements"),
            F.count_distinct("predicate").alias("predicates"),
        )
    )
