"""Scheduled batch runs that fold newly landed dump files into stored tables.

A stored table lives in a state folder with three parts:

* ``table/v=<N>/<attempt>``: rows that run ``N`` stored;
* ``files/v=<N>/<attempt>``: the files they come from;
* ``commits/<N>.<attempt>``: an empty marker naming the attempt, written
  last, once both are complete, and never replaced.

A run takes the scanned files of the listing that no earlier run folded in,
counts their statements, merges the counts by key with those of the runs just
before it, stores them as version ``N+1`` and then writes its marker. Every
attempt writes into a new folder, so nothing is ever
overwritten. A run that fails before the marker leaves no committed trace and
the next run redoes it in a folder of its own. If two overlapping runs
commit the same version, every reader takes the attempt with the smaller
name; its table and file list were written together, so the choice is
consistent. A run that finds no new file commits nothing. So no sequence of
failed, repeated or overlapping runs counts a file twice.

How many runs a version merges depends on its number only: every eighth takes
in the last eight, every 64th the last 64, and so on, and others just their
own. A row so is written again once per power of eight and not by every later
run, and the table after any run is found by merging the few versions that
``StoredTable.pieces`` names. The raw lines of earlier files are never read again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ntscope.operators import stats
from ntscope.operators.ingest import parse_ntriples
from ntscope.sources import fs
from ntscope.sources.dump import DEFAULT_FOLDER, is_scanned, scan_dump_lines
from ntscope.sources.rounds import brief_shuffles


#: Each power of this many runs is merged into one piece.
MERGED_RUNS = 8

#: A run with more new files looks for the range of their names, not for each name.
NAMED_FILES = 100

#: Spark's Parquet scan looks for each value of a list that is no longer than this.
SCANNED_LIST = 10


def first_merged(version: int) -> int:
    """The earliest run whose rows are merged into those of ``version``."""
    span = 1
    while version % (span * MERGED_RUNS) == 0:
        span *= MERGED_RUNS
    return version - span + 1


class StoredTable:
    """A versioned table with the list of files folded into it.

    ``merge`` aggregates rows of several versions by key.
    """

    def __init__(self, spark: SparkSession, state_dir: str, merge: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.state_dir = state_dir
        self.merge = merge
        self._known: dict[int, str] = {}

    def _commits(self) -> dict[int, str]:
        out = {}
        for name in fs.list_names(self.spark, os.path.join(self.state_dir, "commits")):
            version, _, attempt = name.partition(".")
            if version.isdigit() and attempt:
                v = int(version)
                out[v] = min(attempt, out.get(v, attempt))
        self._known = out
        return out

    def _path(self, part: str, version: int, attempt: str) -> str:
        return os.path.join(self.state_dir, part, f"v={version}", attempt)

    def version(self) -> int:
        """The newest committed version, 0 when nothing is committed."""
        return max(self._commits(), default=0)

    def pieces(self, version: int, after: int = 0) -> list[int]:
        """The versions whose rows together are those of the runs from ``after`` + 1 to ``version``."""
        found = []
        while version > after:
            found.append(version)
            version = first_merged(version) - 1
        return found

    def rows(self, part: str, versions: list[int], schema: StructType | str | None = None) -> DataFrame | None:
        """What the versions stored in ``table`` or ``files``, not merged; None without versions."""
        if not versions:
            return None
        # listed anew only for versions not seen yet, as a long schedule leaves many markers
        commits = self._known if self._known.keys() >= set(versions) else self._commits()
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[self._path(part, v, commits[v]) for v in versions])

    def table(self, version: int | None = None, schema: StructType | None = None) -> DataFrame | None:
        """The table after a run, the newest one unless ``version`` is given."""
        pieces = self.pieces(self.version() if version is None else version)
        if len(pieces) > 1 and self.merge is None:
            raise ValueError("this version is stored in several pieces; reading it takes the table's merge")
        stored = self.rows("table", pieces, schema)
        return self.merge(stored) if len(pieces) > 1 else stored

    def files(self, version: int | None = None) -> DataFrame | None:
        """Every file folded in up to a run, the newest one unless ``version`` is given."""
        return self.rows("files", self.pieces(self.version() if version is None else version), "file_name string")

    def commit(self, version: int, rows: DataFrame, files: DataFrame) -> None:
        """Store the rows and files of one run, merged with those of the runs that ``version`` takes in.

        ``rows`` has one row per key.
        """
        if version in self._commits():
            raise RuntimeError(f"version {version} of {self.state_dir} is already committed")
        taken_in = self.pieces(version - 1, first_merged(version) - 1)
        if taken_in:
            rows = self.merge(rows.unionByName(self.rows("table", taken_in, rows.schema)))
            files = files.unionByName(self.rows("files", taken_in, files.schema))
        attempt = "attempt=a" + uuid.uuid4().hex
        with brief_shuffles(self.spark):  # a long schedule would fill the disks with them
            rows.write.parquet(self._path("table", version, attempt))
            files.write.parquet(self._path("files", version, attempt))
        fs.write_marker(self.spark, os.path.join(self.state_dir, "commits", f"{version}.{attempt}"))


def new_files(
    listing: DataFrame,
    done: DataFrame | None,
    folder: str = DEFAULT_FOLDER,
    landed_before=None,
) -> DataFrame:
    """Scanned files of the listing not yet folded in, with their landing time.

    ``landed_before`` (a timestamp) leaves out files that landed at or after
    it, as a run scheduled at that time would not have seen them.
    """
    files = listing.where(is_scanned(F.col("file_name"), folder)).select("file_name", "modified_at")
    if landed_before is not None:
        ts_type = listing.schema["modified_at"].dataType
        files = files.where(F.col("modified_at") < F.lit(landed_before).cast(ts_type))
    if done is not None:
        files = files.join(done.select("file_name"), "file_name", "left_anti")
    return files


def _in_files(files: DataFrame) -> Column | None:
    """Whether a line may be of one of the files, None without files.

    The condition reaches the Parquet scan, which skips the row groups of other files.
    """
    name = F.col("file_name")
    names = sorted(row[0] for row in files.select("file_name").limit(NAMED_FILES + 1).collect())
    if len(names) > NAMED_FILES:
        return name.between(*files.agg(F.min("file_name"), F.max("file_name")).first())
    # of a longer list the scan would only look for the bounds
    lists = [name.isin(names[i : i + SCANNED_LIST]) for i in range(0, len(names), SCANNED_LIST)]
    return reduce(or_, lists) if lists else None


def fold_new_files(
    spark: SparkSession,
    lines: DataFrame,
    listing: DataFrame,
    state_dir: str,
    count: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    landed_before=None,
) -> DataFrame:
    """One scheduled run: fold the statements of new files into the stored table.

    ``count`` turns statements (with ``file_name``, ``line_no`` and the three
    terms, plus the file's ``modified_at`` and the run's ``run``) into one row
    per key; ``merge`` aggregates the rows of several versions by key.
    Returns the newest committed table.
    """
    store = StoredTable(spark, state_dir, merge)
    version = store.version()
    done = store.files(version)
    fresh = new_files(listing, done, landed_before=landed_before).checkpoint()
    in_fresh = _in_files(fresh)
    if in_fresh is None:
        return store.table(version)
    run_lines = scan_dump_lines(lines.where(in_fresh)).join(fresh, "file_name")
    statements = parse_ntriples(run_lines, keep=["modified_at"]).withColumn(
        "run", F.lit(version + 1)
    )
    counted = count(statements)
    store.commit(version + 1, counted, fresh.select("file_name"))
    return store.table(version + 1, counted.schema)


def _term_counts(statements: DataFrame) -> DataFrame:
    return stats.term_position_counts(statements)


def _sum_by(key: list[str], cols: list[str]) -> Callable[[DataFrame], DataFrame]:
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])

    return merge


def fold_term_stats(
    spark: SparkSession, lines: DataFrame, listing: DataFrame, state_dir: str, landed_before=None
) -> DataFrame:
    """Fold new files into a stored ``term, subject_count, predicate_count, object_count`` table."""
    return fold_new_files(
        spark, lines, listing, state_dir, _term_counts,
        _sum_by(["term"], ["subject_count", "predicate_count", "object_count"]), landed_before,
    )


def fold_subject_counts(
    spark: SparkSession, lines: DataFrame, listing: DataFrame, state_dir: str, landed_before=None
) -> DataFrame:
    """Fold new files into a stored ``subject, n`` table."""
    return fold_new_files(
        spark, lines, listing, state_dir, stats.subject_triple_counts,
        _sum_by(["subject"], ["n"]), landed_before,
    )


STATEMENT = ["subject", "predicate", "object"]


def _with_files(rows: DataFrame) -> DataFrame:
    # stored as the place in the merge order, o, beside the file's name, f
    first, last = (F.struct(F.col(c).alias("o"), F.col(c)["file_name"].alias("f")).alias(c) for c in ("first", "last"))
    return rows.select(*STATEMENT, "occurrences", first, last)


def _statement_counts(statements: DataFrame) -> DataFrame:
    # merge order: run, then landing time, then file name
    order = F.struct("run", "modified_at", "file_name")
    return _with_files(
        statements.groupBy(*STATEMENT).agg(
            F.count(F.lit(1)).alias("occurrences"), F.min(order).alias("first"), F.max(order).alias("last")
        )
    )


def _merge_statements(rows: DataFrame) -> DataFrame:
    """One row per statement from several versions, each of which has it once at most.

    So few rows can be combined before the shuffle that sorting them there does
    not pay: they are dealt out by statement first, and sorted once.
    """
    places = rows.select(*STATEMENT, "occurrences", F.col("first.o").alias("first"), F.col("last.o").alias("last"))
    return _with_files(
        places.repartition(*STATEMENT).groupBy(*STATEMENT).agg(
            F.sum("occurrences").cast("bigint").alias("occurrences"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def upsert_statements(
    spark: SparkSession, lines: DataFrame, listing: DataFrame, state_dir: str, landed_before=None
) -> DataFrame:
    """Merge new files into a table of distinct statements.

    Each stored row keeps its occurrence count and the first and last merged
    files that hold it. Files are merged in landing order (``modified_at``,
    then name), one run after another, so a run that merges several files
    gives the same table as merging them one at a time. Returns the table
    with ``first_file`` and ``last_file``.
    """
    stored = fold_new_files(
        spark, lines, listing, state_dir, _statement_counts, _merge_statements, landed_before
    )
    return statement_view(stored)


def statement_view(stored: DataFrame | None) -> DataFrame | None:
    """The user-facing columns of a stored statement table."""
    if stored is None:
        return None
    return stored.select(
        "subject", "predicate", "object", "occurrences",
        F.col("first.f").alias("first_file"), F.col("last.f").alias("last_file"),
    )
