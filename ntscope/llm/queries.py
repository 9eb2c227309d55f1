"""The operators of this package applied to whole tables of a corpus folder.

Each query is a function of (spark, folder) over the Parquet tables
documents, labels, benchmark, pages and embeddings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ntscope.llm import decontamination, exact_dedup, fill_in_middle, hard_negatives, html_text, license_scan, near_copies, packing, quality, repeats, sharding, token_counts

#: Documents that score less are taken as poor.
GOOD = 0.7
TOKEN_LIMIT = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning: a fixed quarter by id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def quality_model(spark: SparkSession, documents: DataFrame, folder: str) -> quality.QualityModel:
    """A model fitted on the labels that are not held out."""
    learn = documents.filter(~held_out())
    return quality.train(learn, table(spark, folder, "labels").filter(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored, score = quality.add_scores(documents, quality_model(spark, documents, folder))
    return scored.select("doc_id", held_out().alias("held_out"), F.col(score).alias("score"), (F.col(score) >= GOOD).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return html_text.extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, and how many of their words."""
    return decontamination.passage_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.add_token_counts(documents, vocabulary("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.license_report(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy group of every document and whether it stays."""
    return exact_dedup.copy_groups(table(spark, folder, "documents"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copy_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that occur more than once."""
    return repeats.remove_repeats(table(spark, folder, "documents")).drop("kept")


def labelled_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, against all vectors.

    Every seventh vector counts under the next label, as a share of wrong labels does in practice.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding", label.alias("label"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, and its place there, among 40 of nearly equal bytes."""
    sharded = sharding.shard_documents(table(spark, folder, "documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and reordered, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )
