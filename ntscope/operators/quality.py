"""Validation reports over a dump and its saved outputs.

These operators answer "did the ingest see what the folder holds?" and "do
saved counts still agree with the data?". Each is one or two aggregations;
where several figures come from the same lines they are folded into a single
pass, so the dump is scanned and parsed once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ntscope.functions.ntriples import strip_bom
from ntscope.operators.ingest import classify_lines
from ntscope.sources.dump import DEFAULT_FOLDER, is_scanned


def compare_runs(current: DataFrame, previous: DataFrame, key: str = "subject") -> DataFrame:
    """Full outer comparison of two per-key count tables ``(key, n)``.

    Both inputs are already aggregated per key, so the join is one shuffle of
    at most one row per key and side.
    """
    cur = current.select(F.col(key), F.col("n").alias("current_n"))
    prev = previous.select(F.col(key), F.col("n").alias("previous_n"))
    return cur.join(prev, key, "full_outer").select(
        key, "current_n", "previous_n", (F.col("current_n") - F.col("previous_n")).alias("delta")
    )


def check_counts(saved: DataFrame, computed: DataFrame, key: str = "subject") -> DataFrame:
    """Saved per-key counts against recomputed ones, with a status per key."""
    s = saved.select(F.col(key), F.col("n").alias("saved_n"))
    c = computed.select(F.col(key), F.col("n").alias("computed_n"))
    status = (
        F.when(F.col("saved_n").isNull(), F.lit("missing_saved"))
        .when(F.col("computed_n").isNull(), F.lit("missing_computed"))
        .when(F.col("saved_n") == F.col("computed_n"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return s.join(c, key, "full_outer").select(key, "saved_n", "computed_n", status.alias("status"))


def file_inventory(listing: DataFrame, lines: DataFrame, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """Per listed file: whether a scan reads it and its line, statement and rejected counts.

    Lines are counted for every listed file, read or not, after removing a
    byte-order mark from a first line. Lines of unlisted files are dropped.
    """
    classified = classify_lines(
        lines.select(
            "file_name", "line_no", strip_bom(F.col("value"), F.col("line_no")).alias("value")
        )
    )
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("kind") == "statement").cast("bigint").alias("statement_count"),
        F.count_if(F.col("kind") == "rejected").cast("bigint").alias("rejected_count"),
    )
    return listing.join(per_file, "file_name", "left").select(
        "file_name",
        is_scanned(F.col("file_name"), folder).alias("is_read"),
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("line_count", "statement_count", "rejected_count")],
        "byte_size",
        "modified_at",
    )


def ingest_summary(lines: DataFrame) -> DataFrame:
    """One-row summary of an ingest: files, lines by kind and distinct terms per position.

    Every line emits one row keyed by its file (for the file count), and
    statements add one row per term; non-statements add one row for their
    kind. A single aggregation over those keys, partially combined on the
    map side, gives all figures.
    """
    c = classify_lines(lines)
    kind = F.col("kind")
    file_item = F.struct(F.lit("f").alias("tag"), F.lit(9).alias("pos"), F.col("file_name").alias("key"))

    def term_item(pos: int, col: str):
        return F.struct(F.lit("t").alias("tag"), F.lit(pos).alias("pos"), F.col(col).alias("key"))

    other_item = F.struct(
        F.lit("k").alias("tag"),
        F.when(kind == "skipped", F.lit(-1)).otherwise(F.lit(-2)).alias("pos"),
        F.lit(None).cast("string").alias("key"),
    )
    items = F.when(
        kind == "statement",
        F.array(file_item, term_item(0, "subject"), term_item(1, "predicate"), term_item(2, "object")),
    ).otherwise(F.array(file_item, other_item))
    exploded = c.select(F.inline(items))
    per_key = exploded.groupBy("tag", "key").agg(
        *[F.count_if(F.col("pos") == p).alias(f"c{i}") for i, p in enumerate([0, 1, 2, -1, -2])]
    )
    tag = F.col("tag")
    return per_key.agg(
        F.count_if(tag == "f").cast("bigint").alias("files_read"),
        (F.sum("c0") + F.sum("c3") + F.sum("c4")).cast("bigint").alias("lines"),
        F.sum("c3").cast("bigint").alias("skipped_lines"),
        F.sum("c0").cast("bigint").alias("statements"),
        F.sum("c4").cast("bigint").alias("rejected_lines"),
        F.count_if((tag == "t") & (F.col("c0") > 0)).cast("bigint").alias("distinct_subjects"),
        F.count_if((tag == "t") & (F.col("c1") > 0)).cast("bigint").alias("distinct_predicates"),
        F.count_if((tag == "t") & (F.col("c2") > 0)).cast("bigint").alias("distinct_objects"),
        F.count_if(tag == "t").cast("bigint").alias("distinct_terms"),
    ).select(*[F.coalesce(F.col(x), F.lit(0).cast("bigint")).alias(x) for x in (
        "files_read", "lines", "skipped_lines", "statements", "rejected_lines",
        "distinct_subjects", "distinct_predicates", "distinct_objects", "distinct_terms")])
