"""Checking statements against declared shapes: required, single and well-linked values."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ntscope.functions.ntriples import is_resource, literal_language
from ntscope.operators.schema import TYPE


@dataclass(frozen=True)
class Shape:
    """One constraint on a predicate's values.

    ``minCount``: every instance of ``of_class`` has a value. ``maxCount``: no subject has several.
    ``uniqueLang``: no subject has several literals with one language tag. ``class``: every value is
    an instance of ``of_class``.
    """

    constraint: str
    predicate: str
    of_class: str | None = None


def violations(triples: DataFrame, shapes: list[Shape], type_predicate: str = TYPE) -> DataFrame:
    """``(constraint, subject, value)``, one row per violation; repeated statements change nothing.

    ``value`` is the language tag for ``uniqueLang``, the object for ``class`` and else ''.
    Only statements that a shape speaks of are kept, once for all shapes.
    """
    asked = {type_predicate, *(s.predicate for s in shapes)}
    rows = triples.where(F.col("predicate").isin(*asked)).select("subject", "predicate", "object").distinct().checkpoint()

    def instances(name: str) -> DataFrame:
        return rows.where((F.col("predicate") == type_predicate) & (F.col("object") == name)).select("subject")

    def found(shape: Shape) -> DataFrame:
        own = rows.where(F.col("predicate") == shape.predicate)
        nothing = F.lit("").alias("value")
        if shape.constraint == "minCount":
            return instances(shape.of_class).join(own, "subject", "left_anti").select("subject", nothing)
        if shape.constraint == "maxCount":
            return own.groupBy("subject").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("subject", nothing)
        if shape.constraint == "uniqueLang":
            tagged = own.where(F.col("object").startswith('"')).select("subject", F.lower(literal_language(F.col("object"))).alias("value"))
            return tagged.where("value != ''").groupBy("subject", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("subject", "value")
        if shape.constraint == "class":
            members = instances(shape.of_class).where(is_resource(F.col("subject"))).withColumnRenamed("subject", "object")
            return own.join(members, "object", "left_anti").select("subject", F.col("object").alias("value"))
        raise ValueError(f"unknown constraint {shape.constraint}")

    parts = [found(s).select(F.lit(s.constraint).alias("constraint"), "subject", "value") for s in shapes]
    return reduce(DataFrame.union, parts).distinct()
