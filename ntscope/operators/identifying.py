"""Smallest sets of predicates whose values tell the members of a class apart.

Sets are tested level by level. A set that few members use, or that already identifies them, has
no larger sets worth testing, so a level is built only from sets of the one before whose parts
all remain (Agrawal and Srikant, "Fast Algorithms for Mining Association Rules", 1994).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ntscope.operators.schema import TYPE, class_sets

SETS = "class string, predicates array<string>"


def member_values(triples: DataFrame, least: float, type_predicate: str) -> tuple[DataFrame, DataFrame]:
    """``(class, values)`` per instance, with a digest of its objects per widely used predicate, and
    ``(class, predicate, needed)`` for these predicates."""
    used = triples.where(F.col("predicate") != type_predicate).select("subject", "predicate", "object").distinct()
    digest = F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), "object")).alias(f"h{seed}") for seed in (1, 2)))
    used = used.groupBy("subject", "predicate").agg(digest.alias("digest"))
    described = used.groupBy("subject").agg(F.map_from_entries(F.collect_list(F.struct("predicate", "digest"))).alias("values"))
    classes = class_sets(triples, type_predicate).checkpoint()
    members = classes.join(described, "subject").select(F.explode("classes").alias("class"), "values").checkpoint()
    needed = classes.select(F.explode("classes").alias("class")).groupBy("class").agg(F.greatest(F.lit(2.0), F.count(F.lit(1)) * least).alias("needed"))
    widely = members.select("class", F.explode(F.map_keys("values")).alias("predicate")).groupBy("class", "predicate").agg(F.count(F.lit(1)).alias("n"))
    return members, widely.join(needed, "class").where("n >= needed").select("class", "predicate", "needed")


def tested(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``(class, predicates, instances, unique)``: members that use the whole set, and whether no two agree on it.

    The sets, few beside the members, are sent to every task, so a large class stays spread over
    tasks. Members are counted by a set's number and a digest of their values, which takes little memory.
    """
    sets = sets.withColumn("set", F.monotonically_increasing_id()).checkpoint()
    by_class = sets.groupBy("class").agg(F.collect_list(F.struct("set", "predicates")).alias("sets"))
    each = members.join(F.broadcast(by_class), "class").select("values", F.inline("sets"))
    each = each.where(F.forall("predicates", lambda p: F.map_contains_key("values", p)))
    agreed = F.transform("predicates", lambda p: F.element_at("values", p))
    agreeing = each.groupBy("set", *(F.xxhash64(F.lit(seed), agreed).alias(f"h{seed}") for seed in (1, 2))).agg(F.count(F.lit(1)).alias("n"))
    counts = agreeing.groupBy("set").agg(F.sum("n").alias("instances"), (F.max("n") == 1).alias("unique"))
    return sets.join(counts, "set").select("class", "predicates", "instances", "unique")


def next_level(left: DataFrame) -> DataFrame:
    """Sets one larger than those of ``left`` all of whose parts are in it."""
    size = F.size("predicates")
    halves = left.select("class", F.slice("predicates", F.lit(1), size - 1).alias("common"), F.element_at("predicates", -1).alias("last"))
    larger = (
        halves.join(halves.withColumnRenamed("last", "next"), ["class", "common"]).where("last < next")
        .select("class", F.concat("common", F.array("last", "next")).alias("larger"))
    )
    parts = larger.select("class", "larger", F.explode(F.transform("larger", lambda p: F.array_except("larger", F.array(p)))).alias("predicates"))
    kept = parts.join(left, ["class", "predicates"]).groupBy("class", "larger").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.size("larger"))
    return kept.select("class", F.col("larger").alias("predicates"))


def identifying_predicates(triples: DataFrame, least: float = 0.25, type_predicate: str = TYPE) -> DataFrame:
    """``(class, predicates, instances)``: sets that at least ``least`` of the instances, and two, use
    in whole, on which no two of these agree, and of which no part does the same.

    Instances agree on a predicate if they have the same distinct objects for it, told by 128 bits.
    """
    members, widely = member_values(triples, least, type_predicate)
    widely = widely.checkpoint()
    needed = widely.select("class", "needed").distinct()
    sets = widely.select("class", F.array("predicate").alias("predicates"))
    found = triples.sparkSession.createDataFrame([], SETS + ", instances bigint")
    while not sets.isEmpty():
        level = tested(members, sets).join(needed, "class").where("instances >= needed").checkpoint()
        found = found.union(level.where("unique").select("class", "predicates", "instances"))
        sets = next_level(level.where("not unique").select("class", "predicates")).checkpoint()
    return found
