"""Tables of iterative jobs, which need the disk space of one round and not of all.

Checkpoints stay until the session ends, and shuffle files until Spark's driver happens to
collect garbage, so a loop over a large table would fill the disks.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ntscope.session import work_dir
from ntscope.sources import fs

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, the shuffle files of each query are deleted when the query ends."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


class RoundTable:
    """The newest state of a loop, saved in a folder of its own."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = work_dir(spark, "rounds", uuid.uuid4().hex)
        self.rounds = 0

    def save(self, state: DataFrame) -> DataFrame:
        """Save ``state`` and delete the state before it, which only ``state`` may have been read from."""
        self.rounds += 1
        path = os.path.join(self.folder, str(self.rounds))
        state.write.option("compression", "zstd").parquet(path)
        if self.rounds > 1:
            fs.remove_folder(self.spark, os.path.join(self.folder, str(self.rounds - 1)))
        return self.spark.read.schema(state.schema).parquet(path)
