"""Column names that cannot clash with those of the caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fresh(rows: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `rows` is called so."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
