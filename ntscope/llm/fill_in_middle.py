"""Fill-in-the-middle examples: a text cut in three at token ends and put in another order.

A text's token ends are kept as a compressed set of offsets, as roaring bitmaps are: one
container per 65,536 characters, each stored as a sorted array, a bitmap or runs, whichever is
smallest, with the number of ends up to each container. The end of the k-th token is found by a
search for its container and a selection within it.

Null texts count as empty. Cuts depend on the seed and the id alone, so equal rows are cut alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINER = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)
EXAMPLE = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class ArrayContainer:
    """Few offsets: a sorted array."""

    def __init__(self, marks: np.ndarray):
        self.offsets = np.flatnonzero(marks).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class BitmapContainer:
    """Many scattered offsets: one bit per character."""

    def __init__(self, marks: np.ndarray):
        self.bits = np.packbits(marks)

    def select(self, k: int) -> int:
        upto = np.cumsum(ONES[self.bits])
        byte = int(np.searchsorted(upto, k, side="right"))
        before = int(upto[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1]))[k - before])


class RunContainer:
    """Offsets in rows: first offset and length of every run."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.lengths = starts.astype(np.uint16), (ends - starts).astype(np.uint32)

    def select(self, k: int) -> int:
        upto = np.cumsum(self.lengths)
        run = int(np.searchsorted(upto, k, side="right"))
        return int(self.starts[run]) + k - (int(upto[run - 1]) if run else 0)


def container(marks: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the marked offsets."""
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    array, runs = 2 * int(np.count_nonzero(marks)), 3 * len(edges)
    if runs < min(array, CONTAINER // 8):
        return RunContainer(edges[::2], edges[1::2])
    return ArrayContainer(marks) if array <= CONTAINER // 8 else BitmapContainer(marks)


class OffsetSet:
    """Offsets in [0, len(marks)), kept in containers with cumulative counts."""

    def __init__(self, marks: np.ndarray):
        parts = [marks[i : i + CONTAINER] for i in range(0, len(marks), CONTAINER)]
        self.containers = [container(p) for p in parts]
        self.upto = np.cumsum([int(np.count_nonzero(p)) for p in parts], dtype=np.int64)

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, k: int) -> int:
        """The k-th smallest offset, from 0."""
        which = int(np.searchsorted(self.upto, k, side="right"))
        return which * CONTAINER + self.containers[which].select(k - (int(self.upto[which - 1]) if which else 0))


def token_ends(text: str) -> OffsetSet:
    """Offsets of the last characters of tokens: runs of ASCII letters, and every other character."""
    code = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = (code | 32) - 97 < 26
    inside = np.zeros(len(code), bool)
    inside[:-1] = letter[:-1] & letter[1:]
    return OffsetSet(~inside)


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def example(doc_id: int | None, text: str, seed: int, plain_percent: int, suffix_first_percent: int) -> tuple:
    """One row of `EXAMPLE`."""
    ends = token_ends(text)
    n = len(ends)
    first, second, whether, order = draws(seed, doc_id)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or whether % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    a, b = (ends.select(units - 1) + 1 if units else 0 for units in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_percent:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One example per document: its id, tokens, form, characters of prefix and middle, and output.

    `plain_percent` of the texts, empty ones and those that hold one of the marks stay as they
    are. Of the others, `suffix_first_percent` have the form spm and the rest psm.
    """
    chosen = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["id"].to_pylist(), batch["text"].to_pylist())
            made = list(zip(*(example(i, t, seed, plain_percent, suffix_first_percent) for i, t in pairs))) or [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, t) for c, t in zip(made, types))], ["id", "n", "form", "prefix_chars", "middle_chars", "output"]
            )

    return chosen.mapInArrow(transform, f"id {kind}, {EXAMPLE}").withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    psm = F.regexp_replace(output, f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)$", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)$", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
