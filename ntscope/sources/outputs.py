"""Outputs of repeated jobs: each run writes a new folder, and the newest finished one counts.

A job has one stable folder. A run writes below it and then leaves a marker, so
a run that fails changes nothing, a rerun takes the place of the one before,
and rows read from an earlier run stay readable. Nothing is deleted here; old
runs can be removed once no reader needs them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from ntscope.sources import fs

Result = TypeVar("Result")


class JobOutput:
    """The runs of one job below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _finished(self) -> list[tuple[int, str]]:
        names = fs.list_names(self.spark, os.path.join(self.folder, "finished"))
        return sorted((int(n.partition(".")[0]), n) for n in names if n.partition(".")[0].isdigit())

    def current(self) -> str | None:
        """Folder of the newest finished run, None before the first one."""
        finished = self._finished()
        return os.path.join(self.folder, "runs", finished[-1][1]) if finished else None

    def run(self, write: Callable[[str], Result]) -> Result:
        """Call ``write`` with a new folder and make that the current output."""
        finished = self._finished()
        name = f"{finished[-1][0] + 1 if finished else 1}.{uuid.uuid4().hex}"
        result = write(os.path.join(self.folder, "runs", name))
        fs.write_marker(self.spark, os.path.join(self.folder, "finished", name))
        return result
