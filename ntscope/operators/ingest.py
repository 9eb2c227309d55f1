"""Turning dump lines into triples.

Two ingest modes exist. Token mode splits a line into its first three whitespace tokens and
never rejects a line; a literal with spaces is cut at its first space.
N-Triples mode keeps whole terms and sorts every line into a statement, a
skipped line (blank or comment) or a rejected line, so that no malformed
input disappears silently.

All functions are lazy DataFrame transformations made of built-in
expressions: a line is parsed where it is read, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ntscope.functions.ntriples import (
    first_token_or_empty,
    first_tokens,
    has_content,
    line_kind,
    rewrite_statement,
    split_rewritten,
)

TRIPLE_COLUMNS = ["file_name", "line_no", "subject", "predicate", "object"]


def line_ids(rows: DataFrame) -> list[str]:
    """The columns that tell where a line stands; text read from a folder has no line numbers."""
    return [c for c in ("file_name", "line_no") if c in rows.columns]


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that hold a character other than space, tab, LF, CR or FF."""
    return lines.where(has_content(F.col("value")))


def tokenize_triples(lines: DataFrame) -> DataFrame:
    """Token mode: the first three whitespace tokens of each non-blank line.

    A missing token is null and tokens after the third are ignored. Nothing is
    rejected, so a comment line yields '#' and its first words.
    """
    s, p, o = first_tokens(F.col("value"), 3)
    return drop_blank_lines(lines).select(
        *line_ids(lines), s.alias("subject"), p.alias("predicate"), o.alias("object")
    )


_TERMS = "array<struct<subject:string,predicate:string,object:string>>"


def _rewritten(lines: DataFrame, cols: list[str]) -> DataFrame:
    # The match runs once, in its own projection. Later steps read ``_rw``
    # through a generator, which Catalyst does not fold back into a filter,
    # so no plan repeats the regex.
    return lines.select(*cols, rewrite_statement(F.col("value")).alias("_rw"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """N-Triples mode for every line: its kind and, for statements, its terms.

    ``kind`` is 'statement', 'skipped' or 'rejected'. The other columns are the
    line's ``file_name``, ``line_no`` and ``value`` and the three terms (null
    unless the line is a statement).
    """
    rw = _rewritten(lines, [*line_ids(lines), "value"])
    ok = F.col("_rw") != F.col("value")
    s, p, o = split_rewritten(F.col("_rw"))
    item = F.struct(
        line_kind(F.col("value"), ok).alias("kind"),
        F.when(ok, s).alias("subject"),
        F.when(ok, p).alias("predicate"),
        F.when(ok, o).alias("object"),
    )
    return rw.select(*line_ids(lines), "value", F.inline(F.array(item)))


def parse_ntriples(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The statements of the lines, with whole verbatim terms; repeats stay.

    ``keep`` names further input columns to carry along. Each statement line
    yields one row and every other line none.
    """
    cols = [*line_ids(lines), *(keep or [])]
    rw = _rewritten(lines, [*cols, "value"])
    s, p, o = split_rewritten(F.col("_rw"))
    item = F.struct(s.alias("subject"), p.alias("predicate"), o.alias("object"))
    terms = F.when(F.col("_rw") != F.col("value"), F.array(item)).otherwise(
        F.array().cast(_TERMS)
    )
    return rw.select(*cols, F.inline(terms))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither statements nor blank or comment lines."""
    return (
        classify_lines(lines)
        .where(F.col("kind") == "rejected")
        .select(*line_ids(lines), "value")
    )


def split_statements(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split classified lines into (statements, rejected lines)."""
    statements = classified.where(F.col("kind") == "statement").select(*line_ids(classified), "subject", "predicate", "object")
    rejected = classified.where(F.col("kind") == "rejected").select(
        *line_ids(classified), "value"
    )
    return statements, rejected


def term_positions(triples: DataFrame) -> DataFrame:
    """Unpivot triples into one row per term: pos 0 subject, 1 predicate, 2 object.

    Null terms (the missing tokens of short lines) produce no row.
    """
    return triples.select(
        *line_ids(triples),
        F.posexplode(F.array("subject", "predicate", "object")).alias("pos", "term"),
    ).where(F.col("term").isNotNull())


def terms_at_position(positions: DataFrame, pos: int = 1) -> DataFrame:
    """Keep the term occurrences of one position; the predicate by default."""
    return positions.where(F.col("pos") == pos)


def subject_predicate_pairs(triples: DataFrame, fill: str | None = None) -> DataFrame:
    """The subject and predicate of each triple; ``fill`` replaces missing tokens."""
    pairs = triples.select(*line_ids(triples), "subject", "predicate")
    if fill is not None:
        pairs = pairs.fillna(fill, subset=["subject", "predicate"])
    return pairs


def first_token_subjects(lines: DataFrame) -> DataFrame:
    """The first token of every line, '' for lines without one (no line dropped)."""
    return lines.select(*line_ids(lines), first_token_or_empty(F.col("value")).alias("subject"))
