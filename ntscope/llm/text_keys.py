"""Short keys that tell texts apart in corpora of any size.

A 64-bit hash is short enough to be carried with every passage of a text, but among fifty billion
texts some seventy pairs share one. So everything is hashed twice. Where different things have the
same first hash, they go by the second one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clashing(hashes: DataFrame) -> list[int]:
    """Values of `first` that stand beside several values of `second`; about n * n / 2**65 for n different things."""
    seconds = hashes.groupBy("first").agg(F.min("second").alias("low"), F.max("second").alias("high"))
    return [r[0] for r in seconds.filter("low < high").select("first").collect()]


def either(first: Column, second: Column, clashes: list[int]) -> Column:
    """The first hash, or the second where the first is not enough."""
    return F.when(first.isin(clashes), second).otherwise(first) if clashes else first


def text_keys(docs: DataFrame, text: Column) -> Callable[[Column], Column]:
    """A function that gives the key (bigint) of any of the texts in `docs`."""
    first, second = F.xxhash64, lambda column: F.xxhash64(F.lit(1), column)
    clashes = clashing(docs.select(first(text).alias("first"), second(text).alias("second")))
    return lambda column: either(first(column), second(column), clashes)
