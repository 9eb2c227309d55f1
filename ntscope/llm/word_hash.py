"""Vectorised word and n-gram hashing over the text column of Arrow batches.

Texts are hashed where Spark hands them over, as one byte buffer per batch, so
no Python object is made per word. A word's hash is a polynomial over its
bytes modulo 2**64 with random byte values, taken from prefix sums; n-gram
hashes combine word hashes the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value per byte; A-Z share those of a-z when folding."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def word_bytes(separators: bytes) -> np.ndarray:
    """True for every byte that belongs to words."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


#: Words are runs of anything but ASCII white space.
NON_SPACE = word_bytes(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            size = len(self.up)
            for name, factor in (("up", self.base), ("down", self.inverse)):
                powers = getattr(self, name)
                setattr(self, name, np.concatenate([powers, powers * np.uint64(pow(factor, size, 1 << 64))]))


POWERS = Powers(BASE)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of values[i] * BASE**i before each position; see `span_hash`."""
    POWERS.reach(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * POWERS.up[: len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the values in [first, last), the same wherever the span lies."""
    return mix((sums[last] - sums[first]) * POWERS.down[first])


@dataclass
class Chunk:
    """Some consecutive rows of a batch: their bytes and where each row starts."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of a string column in runs of about `chunk_bytes`; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield Chunk(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


@dataclass
class Words:
    """The words of a chunk in order: row within the chunk, byte span and hash."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hash: np.ndarray
    row_starts: np.ndarray

    def per_row(self) -> np.ndarray:
        return np.diff(self.row_starts)


def words(chunk: Chunk, is_word: np.ndarray, values: np.ndarray) -> Words:
    """Split the chunk's rows into words, which never cross rows."""
    inside = is_word[chunk.data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(chunk.offsets))
    heads, tails = chunk.offsets[filled], chunk.offsets[filled + 1] - 1
    starts[heads] = inside[heads]
    ends[tails] = inside[tails]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    row_starts = np.searchsorted(first, chunk.offsets)
    row = np.repeat(np.arange(chunk.rows), np.diff(row_starts))
    return Words(row, first, last, span_hash(prefix_sums(values[chunk.data]), first, last), row_starts)


def gram_hashes(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of n words; of a shorter row, its one whole run."""
    count = len(found.hash)
    sums = prefix_sums(found.hash)
    whole = np.flatnonzero((found.per_row() > 0) & (found.per_row() < n))
    at = np.arange(max(0, count - n + 1))
    at = at[found.row[at] == found.row[at + n - 1]] if len(at) else at
    rows = np.concatenate([found.row[at], whole])
    first = np.concatenate([at, found.row_starts[whole]])
    last = np.concatenate([at + n, found.row_starts[whole + 1]])
    return rows, span_hash(sums, first, last)
