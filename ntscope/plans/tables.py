"""Loading the input tables of a dump and the standard derived views.

A tables folder holds ``nt_lines`` (one row per line of each file under the
dump root), ``dump_files`` (the folder listing) and ``count_lines`` (lines of
saved count outputs), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ntscope.operators.ingest import parse_ntriples, tokenize_triples
from ntscope.sources.dump import DEFAULT_FOLDER, scan_dump_lines


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def dump_lines(spark: SparkSession, tables_dir: str, glob: str | None = None) -> DataFrame:
    """The lines a directory scan of the dump folder reads."""
    return scan_dump_lines(table(spark, tables_dir, "nt_lines"), DEFAULT_FOLDER, glob)


def statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The N-Triples statements of the dump lines."""
    return parse_ntriples(dump_lines(spark, tables_dir))


def token_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token-mode triples of the dump lines."""
    return tokenize_triples(dump_lines(spark, tables_dir))


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump folder listing."""
    return table(spark, tables_dir, "dump_files")


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of saved count outputs."""
    return table(spark, tables_dir, "count_lines")
