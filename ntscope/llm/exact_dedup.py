"""Exact de-duplication of documents that holds up under heavily repeated texts.

Copies are combined in three steps, each comparing whole texts (they are part
of the grouping key, next to their digest): within each task, within one of
several salted groups per digest, and over the salts. A text that fills a
third of the table thus reaches the last step as a handful of rows.

Null counts as the empty text. Of equal texts the row with the largest id
stays; a null id is smaller than any other. If that id occurs on several rows
with the same text, `unique_documents` keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`"), F.lit(""))


def combine_copies(rows: DataFrame, payload: str, salts: int = SALTS) -> DataFrame:
    """(digest, text, top, copies): per distinct text the largest `payload` and the row count.

    `rows` has columns text and `payload`, which must be orderable.
    """
    salted = rows.select(
        F.sha2(F.col("text"), 256).alias("digest"),
        "text",
        F.pmod(F.xxhash64(F.col(payload)), F.lit(salts)).alias("salt"),
        F.col(payload).alias("top"),
    )
    within_salt = salted.groupBy("digest", "salt", "text").agg(F.max("top").alias("top"), F.count("*").alias("copies"))
    return within_salt.groupBy("digest", "text").agg(F.max("top").alias("top"), F.sum("copies").alias("copies"))


def unique_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """The rows of `docs` that stay, one per distinct text, with all their columns."""
    others = [c for c in docs.columns if c != text_col]
    first = [id_col, *(c for c in others if c != id_col)]
    rows = docs.select(
        text_or_empty(text_col).alias("text"),
        F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(first)), F.col(f"`{text_col}`").isNotNull().alias("has_text")).alias("row"),
    )
    kept = combine_copies(rows, "row", salts)
    place = {c: F.col(f"top.c{i}") for i, c in enumerate(first)}
    place[text_col] = F.when(F.col("top.has_text"), F.col("text"))
    return kept.select(*(place[c].alias(c) for c in docs.columns))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256.

    The group table is saved first, so that both sides of the final join are
    plain shuffles and adaptive execution can split a hot digest.
    """
    rows = docs.select(text_or_empty(text_col).alias("text"), F.col(f"`{id_col}`").alias("id"))
    groups = combine_copies(rows, "id", salts).select(F.col("digest").alias("text_sha256"), F.col("top").alias("keep_id"), F.col("copies").alias("group_size")).checkpoint()
    members = rows.select(F.col("id").alias(id_col), F.sha2("text", 256).alias("text_sha256"))
    joined = members.join(groups, "text_sha256")
    return joined.select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
