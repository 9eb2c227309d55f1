"""Batch jobs: from dump lines to written outputs.

Each job takes its input DataFrames, output paths and a write ``mode``, and
returns the result rows as a DataFrame. By default a job refuses to replace
an existing output; pass ``mode="overwrite"`` for a folder the caller owns
and wants each rerun to replace. Term counts, predicate rankings and subject
rankings each come in two modes: token mode (first three whitespace tokens,
no limit, line counts) and N-Triples mode (whole terms, a top-10 limit,
distinct predicates).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ntscope.operators import ranking, stats
from ntscope.operators.ingest import TRIPLE_COLUMNS, classify_lines, tokenize_triples
from ntscope.sources import fs, sinks
from ntscope.sources.sinks import NEW_ONLY
from ntscope.sources.dump import read_text_lines
from ntscope.sources.saved_counts import load_saved_counts, parse_count_lines

TRIPLE_SCHEMA = "file_name string, line_no bigint, subject string, predicate string, object string"


def ntriples_ingest(lines: DataFrame, out: str, mode: str = NEW_ONLY) -> tuple[str, str]:
    """Parse dump lines and write the statement table and the rejected lines.

    One pass over the input parses every line once and writes both tables,
    as the ``kind=statement`` and ``kind=rejected`` partitions of ``out``;
    skipped lines are not kept, and only rejected lines keep their text. Either
    table may be empty. Returns the two table paths.
    """
    classified = classify_lines(lines).where(F.col("kind") != "skipped")
    rejected = F.when(F.col("kind") == "rejected", F.col("value"))
    sinks.write_table(
        classified.select(*TRIPLE_COLUMNS, rejected.alias("value"), "kind"), out, mode, partition_by=["kind"]
    )
    paths = os.path.join(out, "kind=statement"), os.path.join(out, "kind=rejected")
    for path in paths:
        fs.make_folder(lines.sparkSession, path)
    return paths


def read_statement_table(spark: SparkSession, path: str) -> DataFrame:
    """The statements written by ``ntriples_ingest``."""
    return spark.read.schema(TRIPLE_SCHEMA).parquet(path)


def read_rejected_table(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines written by ``ntriples_ingest``."""
    return spark.read.schema("file_name string, line_no bigint, value string").parquet(path)


def token_ingest(lines: DataFrame, out: str, mode: str = NEW_ONLY) -> str:
    """Write the token-mode triples of the lines as a table."""
    sinks.write_table(tokenize_triples(lines), out, mode)
    return out


def term_stats(triples: DataFrame, out: str, mode: str = NEW_ONLY) -> DataFrame:
    """Count each term per position and write ``term,s,p,o`` lines in term order.

    The counts are saved before they are written, so they are computed once
    and returned exactly, whatever characters a term holds.
    """
    counts = stats.term_position_counts(triples).checkpoint()
    sinks.write_term_stats(counts, out, mode)
    return counts


def predicate_ranking(triples: DataFrame, out: str, mode: str = NEW_ONLY) -> DataFrame:
    """Rank every predicate by count, with no limit, and write ranking lines."""
    ranked = ranking.sort_by_count(stats.predicate_counts(triples), "predicate").checkpoint()
    sinks.write_ranking(ranked, "predicate", out, order=[F.asc("position")], mode=mode)
    return ranked


def top_predicates(triples: DataFrame, out: str, k: int = 10, mode: str = NEW_ONLY) -> DataFrame:
    """The ``k`` most frequent predicates, written as ranking lines."""
    top = ranking.top_k(stats.predicate_counts(triples), "predicate", k).checkpoint()
    sinks.write_ranking(top, "predicate", out, order=[F.asc("position")], mode=mode)
    return top


def subject_counts(triples: DataFrame, out: str, mode: str = NEW_ONLY) -> DataFrame:
    """Count triples per subject and save ``subject,n`` lines in subject order.

    Returns the counts exactly, whatever characters a subject holds.
    """
    counts = stats.subject_triple_counts(triples).checkpoint()
    sinks.write_counts(counts, "subject", out, mode)
    return counts


def rank_saved_counts(
    spark: SparkSession, saved: str, out: str, k: int = 10, mode: str = NEW_ONLY
) -> DataFrame:
    """Second stage of the subject ranking: read saved counts, keep the top values."""
    rows = parse_count_lines(read_text_lines(spark, saved), "subject")
    counts = rows.where("parsed").select("subject", "n")
    top = ranking.top_k_with_ties(counts, k).checkpoint()
    sinks.write_ranking(top, "subject", out, mode=mode)
    return top


def top_subjects(
    triples: DataFrame,
    stage_out: str,
    out: str,
    k: int = 10,
    mode: str = NEW_ONLY,
) -> DataFrame:
    """Subjects whose line counts are among the ``k`` highest values, ties kept.

    Stage one saves the per-subject counts, stage two reads them back and ranks them.
    """
    subject_counts(triples, stage_out, mode)
    return rank_saved_counts(triples.sparkSession, stage_out, out, k, mode)


def top_subjects_by_predicates(
    triples: DataFrame, out: str, k: int = 10, mode: str = NEW_ONLY
) -> DataFrame:
    """The ``k`` subjects with the most distinct predicates, written as ranking lines."""
    top = ranking.top_k(stats.subject_distinct_predicates(triples), "subject", k).checkpoint()
    sinks.write_ranking(top, "subject", out, order=[F.asc("position")], mode=mode)
    return top


def saved_counts_ranking(
    count_lines: DataFrame,
    prefix: str,
    out: str,
    quarantine_out: str,
    k: int = 10,
    mode: str = NEW_ONLY,
) -> DataFrame:
    """Rank one saved run's lines: the ``k`` highest count values, ties kept.

    Each parsed line is a row of its own. Unparsable lines are written to the
    quarantine table.
    """
    rows, quarantine = load_saved_counts(count_lines, prefix, "subject")
    sinks.write_table(quarantine, quarantine_out, mode)
    top = ranking.top_k_with_ties(rows, k).checkpoint()
    sinks.write_ranking(
        top,
        "subject",
        out,
        order=[F.desc("n"), F.asc("subject"), F.asc("file_name"), F.asc("line_no")],
        mode=mode,
    )
    return top


REPORTS = ("terms", "predicates", "subjects")


def dump_reports(triples: DataFrame, out: str, k: int = 10) -> DataFrame:
    """Write the term counts, the top predicates and the top subjects of a dump.

    The statements are parsed once and saved. Each report is a folder of text
    lines below ``out``; returns their lines as ``(report, line)``.
    """
    triples = triples.select("subject", "predicate", "object").checkpoint()
    term_stats(triples, os.path.join(out, "terms"))
    top_predicates(triples, os.path.join(out, "predicates"), k)
    top_subjects_by_predicates(triples, os.path.join(out, "subjects"), k)
    return read_reports(triples.sparkSession, out)


def read_reports(spark: SparkSession, out: str) -> DataFrame:
    """The lines written by ``dump_reports``."""
    parts = [
        read_text_lines(spark, os.path.join(out, name)).select(F.lit(name).alias("report"), F.col("value").alias("line"))
        for name in REPORTS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
