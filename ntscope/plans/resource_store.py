"""A store of all statements about each resource and all links to it, for lookups and joins.

Entries are numbered per resource by one global sort and divided into parts of a fixed size, so a
resource with a third of all statements is many rows and no task holds it whole. The parts are
saved as a table bucketed and sorted by resource: a lookup reads one bucket and skips most of it,
and stores with equally many buckets join without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ntscope.functions.ntriples import is_resource
from ntscope.operators.numbering import number_rows

#: Parts of one resource that a task writes together.
PARTS_PER_TASK = 100


def resource_entries(triples: DataFrame) -> DataFrame:
    """``(resource, inverse, predicate, value)``: each distinct statement seen from its subject and from its object."""
    distinct = triples.select("subject", "predicate", "object").distinct()
    seen = lambda resource, inverse, value: F.struct(F.col(resource).alias("resource"), F.lit(inverse).alias("inverse"), "predicate", F.col(value).alias("value"))
    both = F.array(seen("subject", False, "object"), seen("object", True, "subject"))
    return distinct.select(F.inline(both)).where(~F.col("inverse") | is_resource(F.col("resource")))


def resource_parts(triples: DataFrame, part_size: int = 1000) -> DataFrame:
    """``(resource, part, entries)``: every resource's entries in order, ``part_size`` to a part.

    Both sides of the join are saved, so adaptive execution can split the entries of a hub.
    """
    order = ["resource", "inverse", "predicate", "value"]
    numbered = number_rows(resource_entries(triples), [F.asc(c) for c in order], "place", 0)
    first = numbered.groupBy("resource").agg(F.min("place").alias("first")).checkpoint()
    part = F.floor((F.col("place") - F.col("first")) / part_size)
    entries = F.array_sort(F.collect_list(F.struct("inverse", "predicate", "value")))
    return numbered.join(first, "resource").groupBy("resource", part.alias("part")).agg(entries.alias("entries"))


def save_store(triples: DataFrame, out: str, table: str, buckets: int = 64) -> DataFrame:
    """Write the parts below ``out`` and let ``table`` name them, in place of an earlier store of that name.

    The earlier store's files stay where they are. ``buckets`` should grow with
    the store, to about 1 GB a bucket.
    """
    bucket = F.pmod(F.hash("resource"), F.lit(buckets))
    parts = resource_parts(triples).repartition(buckets, bucket, F.floor(F.col("part") / PARTS_PER_TASK))
    parts.write.bucketBy(buckets, "resource").sortBy("resource", "part").option("path", out).mode("overwrite").format("parquet").saveAsTable(table)
    return triples.sparkSession.table(table)
