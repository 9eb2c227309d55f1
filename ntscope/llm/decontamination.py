"""Removal of training documents that repeat passages of benchmark items.

The training text is cut into shards of about a megabyte of whole documents.
Each shard gets a suffix array over its words, and every benchmark suffix is
looked up in it by binary search. Equal starts of at least a window (10 words,
or a whole shorter item) are extended to the longest verbatim match. Only
suffixes that begin with a window of benchmark words enter the array; no other
can match.

Benchmark words are compared by 64-bit hash, and a document word outside the
benchmark's vocabulary ends every match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ntscope.llm.columns import fresh
from ntscope.llm.word_hash import ALPHANUMERIC, byte_values, chunks, words

#: Benchmark text that is broadcast at once; a larger benchmark takes several scans.
BLOCK_BYTES = 16 << 20
MATCH = T.StructType([T.StructField("item", T.StringType()), *(T.StructField(name, T.LongType()) for name in ("item_word", "word", "length"))])


class TestSuffixes:
    """The windows of some benchmark items, with all their suffixes as keys."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.window = window
        self.names = np.array([name for name, _ in items], dtype=object)
        hashes, owner, place, row = [], [], [], 0
        for chunk in chunks(pa.array([text for _, text in items], pa.large_string())):
            found = words(chunk, ALPHANUMERIC, byte_values(fold_case=True))
            hashes.append(found.hash)
            owner.append(found.row + chunk.first_row)
            place.append(np.arange(len(found.hash)) - found.row_starts[found.row])
        hash_, owner, place = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (hashes, owner, place))
        self.vocabulary = np.unique(hash_)
        ids = np.searchsorted(self.vocabulary, hash_) + 1
        length = np.bincount(owner.astype(np.int64), minlength=len(items))
        self.sizes = np.minimum(length, window)
        self.shortest = int(self.sizes[self.sizes > 0].min()) if (self.sizes > 0).any() else 0
        starts = np.flatnonzero(place + self.sizes[owner] <= length[owner]) if len(owner) else np.zeros(0, np.int64)
        self.owner, self.place = owner[starts], place[starts]
        self.length = self.sizes[self.owner] if len(starts) else starts
        keys = window_keys(ids, starts, self.length, window)
        self.low, self.high = as_text(keys), as_text(np.where(keys == 0, np.uint32(0xFFFFFFFF), keys))


def window_keys(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """The `window` word numbers from each start, 0 beyond its length."""
    at = starts[:, None] + np.arange(window)
    inside = np.arange(window) < np.asarray(lengths)[:, None]
    return np.where(inside, ids[np.minimum(at, max(len(ids) - 1, 0))] if len(ids) else 0, 0).astype(np.uint32)


def as_text(keys: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(keys.astype(">u4")).view(f"S{4 * keys.shape[1]}").ravel()


def longest_matches(column: pa.Array, tests: TestSuffixes) -> tuple[np.ndarray, list[list[dict]]]:
    """Per text its number of words and its longest verbatim matches."""
    n_words = np.zeros(len(column), np.int64)
    matches: list[list[dict]] = [[] for _ in range(len(column))]
    values = byte_values(fold_case=True)
    for chunk in chunks(column):
        found = words(chunk, ALPHANUMERIC, values)
        n_words[chunk.first_row : chunk.first_row + chunk.rows] = found.per_row()
        if not len(tests.low) or not len(found.hash):
            continue
        nearest = np.minimum(np.searchsorted(tests.vocabulary, found.hash), len(tests.vocabulary) - 1)
        ids = np.where(tests.vocabulary[nearest] == found.hash, nearest + 1, 0)
        # The known words from each place to the next unknown word or the end of its document.
        stops = np.minimum(next_unknown(ids), found.row_starts[found.row + 1]) - np.arange(len(ids))
        starts = np.flatnonzero(stops >= tests.shortest)
        suffixes = as_text(window_keys(ids, starts, np.minimum(stops[starts], tests.window), tests.window))
        order = np.argsort(suffixes, kind="stable")
        array = suffixes[order]
        low, high = np.searchsorted(array, tests.low, "left"), np.searchsorted(array, tests.high, "right")
        hits = high - low
        test = np.repeat(np.arange(len(hits)), hits)
        place = starts[order[np.repeat(low, hits) + np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)]]
        for row, match in join_diagonals(found.row[place], tests.owner[test], tests.place[test], place - found.row_starts[found.row[place]], tests.length[test]):
            item, item_word, word, length = match
            matches[chunk.first_row + row].append({"item": tests.names[item], "item_word": item_word, "word": word, "length": length})
    return n_words, matches


def next_unknown(ids: np.ndarray) -> np.ndarray:
    """Place of the first 0 at or after each place."""
    zeros = np.append(np.flatnonzero(ids == 0), len(ids))
    return zeros[np.searchsorted(zeros, np.arange(len(ids)))]


def join_diagonals(row: np.ndarray, item: np.ndarray, item_word: np.ndarray, word: np.ndarray, length: np.ndarray) -> Iterator[tuple[int, tuple[int, int, int, int]]]:
    """Join windows that follow each other in both texts into their longest match."""
    order = np.lexsort((word, word - item_word, item, row))
    row, item, item_word, word, length = (x[order] for x in (row, item, item_word, word, length))
    if not len(row):
        return
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(word - item_word) != 0) | (np.diff(word) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1
    spans = word[last] + length[last] - word[first]
    yield from zip(row[first].tolist(), zip(item[first].tolist(), item_word[first].tolist(), word[first].tolist(), spans.tolist(), strict=True), strict=True)


def search_batches(batches: Iterator[pa.RecordBatch], tests: Broadcast, text_col: str, words_col: str, matches_col: str) -> Iterator[pa.RecordBatch]:
    suffixes = tests.value
    kind = pa.list_(pa.struct([("item", pa.string()), ("item_word", pa.int64()), ("word", pa.int64()), ("length", pa.int64())]))
    for batch in batches:
        n_words, matches = longest_matches(batch.column(text_col), suffixes)
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        if matches_col in columns:
            matches = [a + b for a, b in zip(columns[matches_col].to_pylist(), matches, strict=True)]
        columns |= {words_col: pa.array(n_words), matches_col: pa.array(matches, kind)}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of about `block_bytes`, one in the driver at a time."""
    block, size = [], 0
    for name, text in items.select(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")), F.col(f"`{text_col}`")).filter(F.col(f"`{text_col}`").isNotNull()).toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += len(text)
    yield block


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, str, str]:
    """`docs` with its word count and longest verbatim matches, and the names of these two columns.

    Each match gives the item, its first word there and in the document, and
    its length in words. Null and empty texts have no words. The benchmark is
    a set of queries: blocks of it are broadcast, and each block is looked up
    in all documents, in one pass per block without a shuffle.
    """
    words_col, matches_col = fresh(docs, "n_words"), fresh(docs, "passages")
    schema = T.StructType([*docs.schema, T.StructField(words_col, T.LongType()), T.StructField(matches_col, T.ArrayType(MATCH))])
    for block in blocks(items, item_id_col, item_text_col, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(TestSuffixes(block, window))
        docs = docs.mapInArrow(partial(search_batches, tests=shared, text_col=text_col, words_col=words_col, matches_col=matches_col), schema)
    return docs, words_col, matches_col


def covered_words(matches_col: str) -> F.Column:
    """Number of document words inside any match."""
    spans = F.array_sort(F.transform(F.col(matches_col), lambda m: F.struct(m["word"].alias("first"), (m["word"] + m["length"]).alias("last"))))
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("upto"))
    add = lambda a, s: F.struct((a["covered"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"], a["upto"]))).alias("covered"), F.greatest(a["upto"], s["last"]).alias("upto"))
    return F.aggregate(spans, start, add, lambda a: a["covered"])


def passage_report(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per document: id, n_words, n_hit, n_items, items_sha256 and contaminated."""
    options.setdefault("text_col", "text")
    found, words_col, matches_col = find_passages(docs.select(id_col, options["text_col"]), items, **options)
    names = F.array_sort(F.array_distinct(F.transform(F.col(matches_col), lambda m: m["item"])))
    hit = covered_words(matches_col)
    return found.select(
        id_col, F.col(words_col).alias("n_words"), hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def without_passages(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of `docs` in which no window of any benchmark item occurs."""
    found, _, matches_col = find_passages(docs, items, **options)
    return found.filter(F.size(matches_col) == 0).select(*(F.col(f"`{c}`") for c in docs.columns))
