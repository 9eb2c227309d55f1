"""Fixed-size weighted samples from which totals can be estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ntscope.operators.schema import TYPE, class_sets


def class_sample(triples: DataFrame, size: int = 100, seed: int = 0, type_predicate: str = TYPE) -> DataFrame:
    """``(class, resource, weight, represents)``: up to ``size`` instances per class, much-described ones more likely.

    Priority sampling (Duffield, Lund and Thorup, 2007): a resource's priority is
    its weight, the number of its statements, over a random number. The ``size``
    highest stay, and the next one is the threshold that they stand for at least, which makes
    sums over ``represents`` unbiased. The random number is a hash of seed and resource, so the
    sample does not depend on how the input is divided. Each task passes on only
    its highest priorities per class.
    """
    classes = class_sets(triples, type_predicate).checkpoint()
    weights = triples.groupBy("subject").agg(F.count(F.lit(1)).alias("weight"))
    # 53 bits of the hash as a number above 0 and up to 1.
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "subject"), 11) + 1) / F.lit(2.0**53)
    rows = weights.join(classes, "subject").select(
        F.explode("classes").alias("class"), F.col("subject").alias("resource"), "weight", (F.col("weight") / random).alias("priority")
    )
    by_priority = Window.partitionBy("class").orderBy(F.desc("priority"), "resource")
    ranked = rows.withColumn("place", F.row_number().over(by_priority)).where(F.col("place") <= size + 1)
    threshold = F.max(F.when(F.col("place") == size + 1, F.col("priority"))).over(Window.partitionBy("class"))
    kept = ranked.withColumn("threshold", threshold).where(F.col("place") <= size)
    return kept.select("class", "resource", "weight", F.greatest(F.col("weight").cast("double"), "threshold").alias("represents"))
