"""Reading a dump folder as rows of lines.

A dump folder holds N-Triples files plus the clutter that distributed writers
and editors leave next to them. A directory scan reads the visible files that
sit directly in the folder: names starting with '_' or '.' are hidden, and
subfolders are not descended into. Backups (``~``) and compressed files are
visible, so they are read unless a name pattern leaves them out.

The line table has one row per text line with ``file_name`` (relative to the
dump root), ``line_no`` (1-based), ``byte_offset`` and ``value``. All
filters here are plain column predicates, so Spark pushes the folder prefix
into the Parquet scan and prunes the columns a query does not need.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ntscope.functions.ntriples import strip_bom

DEFAULT_FOLDER = "dumps/"

LINE_SCHEMA = "file_name string, line_no bigint, byte_offset bigint, value string"


def _folder(folder: str) -> str:
    return folder if folder.endswith("/") else folder + "/"


def glob_to_regex(glob: str) -> str:
    """Translate a file-name pattern: '*' is any run without '/', '?' one character."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "".join(out)


def is_scanned(file_name: Column, folder: str = DEFAULT_FOLDER, glob: str | None = None) -> Column:
    """True when a directory scan of ``folder`` reads the file.

    The file must sit directly in the folder and its name must not start with
    '_' or '.'; with ``glob`` the name must also match the pattern.
    """
    folder = _folder(folder)
    name = r"[^/_.][^/]*" if glob is None else r"(?=[^/_.])" + glob_to_regex(glob)
    pattern = "^" + re.escape(folder) + name + r"\z"
    return file_name.startswith(folder) & file_name.rlike(pattern)


def scan_dump_lines(
    lines: DataFrame, folder: str = DEFAULT_FOLDER, glob: str | None = None
) -> DataFrame:
    """The dump lines: every line of every scanned file, verbatim.

    Empty, blank, comment and malformed lines all stay, and so does repeated
    text. Only a byte-order mark at the start of a file's first line is
    removed.
    """
    return lines.where(is_scanned(F.col("file_name"), folder, glob)).select(
        "file_name",
        "line_no",
        strip_bom(F.col("value"), F.col("line_no")).alias("value"),
    )


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a line table stored as Parquet."""
    return spark.read.parquet(path)


def read_text_lines(
    spark: SparkSession, path: str, glob: str | None = None, line_sep: str | None = "\n"
) -> DataFrame:
    """Read every line of the text files under ``path`` with Spark's text source.

    Lines end at ``line_sep``, or at any of LF, CR and CRLF if that is None,
    which suits dumps from other systems.

    Spark's file index already skips names starting with '_' or '.'. The result
    has ``file_name`` (the full path) and ``value``; plain text readers keep no
    line numbers, so this source suits outputs and folders whose order does
    not matter.
    """
    reader = spark.read.option("recursiveFileLookup", "false")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(path)
    return df.select(F.col("_metadata.file_path").alias("file_name"), "value")
