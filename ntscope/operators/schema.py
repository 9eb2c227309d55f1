"""What a dump's data says about its schema: classes, their links and their predicates.

A resource belongs to the classes that its type statements name. Classes are
first gathered into one sorted set per resource, so joining them to statements
adds no rows; they are expanded only after the counts have been added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ntscope.functions.ntriples import is_resource
from ntscope.operators.stats import characteristic_sets

#: The predicate that gives a resource a class.
TYPE = "<https://vocab.example.net/core#type>"


def class_sets(triples: DataFrame, type_predicate: str = TYPE) -> DataFrame:
    """``(subject, classes)``: the sorted distinct classes of every resource that has one."""
    typed = triples.where((F.col("predicate") == type_predicate) & is_resource(F.col("object")))
    return typed.groupBy("subject").agg(F.array_sort(F.collect_set("object")).alias("classes"))


def class_link_summary(triples: DataFrame, type_predicate: str = TYPE, hub_links: int = 100_000) -> DataFrame:
    """Links per subject class, predicate and object class; '' stands for no class.

    A link is a statement between resources other than a type statement. The few
    subjects with over ``hub_links`` links have their classes sent to every task, so
    no task holds all links of a hub. After the first join, links are counted per
    object, so no object is hot in the second.
    """
    links = triples.where((F.col("predicate") != type_predicate) & is_resource(F.col("object")))
    links = links.select("subject", "predicate", "object").checkpoint()
    classes = class_sets(triples, type_predicate).checkpoint()
    none = F.array(F.lit(""))
    of_subject = classes.withColumnRenamed("classes", "subject_classes")
    of_object = classes.select(F.col("subject").alias("object"), F.col("classes").alias("object_classes"))
    hubs = links.groupBy("subject").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hub_links).select("subject")
    hubs = hubs.join(of_subject, "subject", "left").checkpoint()
    of_hubs = links.join(F.broadcast(hubs), "subject")
    of_others = links.join(F.broadcast(hubs.select("subject")), "subject", "left_anti").join(of_subject, "subject", "left")
    by_object = (
        of_hubs.unionByName(of_others)
        .groupBy(F.coalesce("subject_classes", none).alias("subject_classes"), "predicate", "object")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    by_sets = (
        by_object.join(of_object, "object", "left")
        .groupBy("subject_classes", "predicate", F.coalesce("object_classes", none).alias("object_classes"))
        .agg(F.sum("links").alias("links"))
    )
    pairs = by_sets.select(F.explode("subject_classes").alias("subject_class"), "predicate", "object_classes", "links")
    return (
        pairs.select("subject_class", "predicate", F.explode("object_classes").alias("object_class"), "links")
        .groupBy("subject_class", "predicate", "object_class")
        .agg(F.sum("links").alias("links"))
    )


def class_property_coverage(triples: DataFrame, type_predicate: str = TYPE) -> DataFrame:
    """Per class and predicate: how many instances use it, their share, and the most objects one has."""
    classes = class_sets(triples, type_predicate).checkpoint()
    instances = classes.select(F.explode("classes").alias("class")).groupBy("class").agg(F.count(F.lit(1)).alias("instances"))
    used = triples.groupBy("subject", "predicate").agg(F.count_distinct("object").alias("objects"))
    by_class = (
        used.join(classes, "subject")
        .select(F.explode("classes").alias("class"), "predicate", "objects")
        .groupBy("class", "predicate")
        .agg(F.count(F.lit(1)).alias("with_predicate"), F.max("objects").alias("max_objects"))
    )
    coverage = F.col("with_predicate") / F.col("instances")
    return by_class.join(instances, "class").select(
        "class", "predicate", "instances", "with_predicate", coverage.alias("coverage"), "max_objects"
    )


def predicate_cooccurrence(triples: DataFrame) -> DataFrame:
    """Subjects that use both predicates, for every pair that occurs, in byte order.

    Subjects are first counted per predicate set. A dump has few distinct sets,
    so pairs are formed once per set and not once per subject.
    """
    sets = characteristic_sets(triples).select("subjects", "predicates", F.posexplode("predicates").alias("place", "predicate_a"))
    later = F.slice("predicates", F.col("place") + 2, F.size("predicates"))
    return (
        sets.select("predicate_a", F.explode(later).alias("predicate_b"), "subjects")
        .groupBy("predicate_a", "predicate_b")
        .agg(F.sum("subjects").alias("subjects"))
    )
