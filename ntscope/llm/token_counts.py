"""Token counts of a byte-level BPE vocabulary, without making token ids.

A piece of text is held as a linked list of symbols with a heap of its
adjacent pairs. The pair of lowest merge rank is popped and merged until none
is left; the token count is the number of first symbols less the merges.
Pieces repeat a lot, so each task remembers the counts of those it has seen.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ntscope.llm.columns import fresh

#: Split of a text into pieces that merges never cross.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+".replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
#: Remembered pieces per Python worker, about 80 MB.
MEMORY = 500_000
#: Longer pieces are counted anew each time, which keeps the memory bounded.
LONG = 100
#: Marks a word whose count depends on the white space around it.
DEPENDS = 1 << 50


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PieceCounter(dict):
    """Token counts of words that follow a space, computed when first asked for."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        parsed = json.loads(vocabulary)
        merges = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.symbols = byte_symbols()
        self.pieces: dict[str, int] = {}
        special = [t["content"] for t in parsed["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def merged_length(self, piece: str) -> int:
        """Symbols left after all merges within one piece."""
        symbols = [self.symbols[b] for b in piece.encode()]
        n = len(symbols)
        after, before, ranks = list(range(1, n + 1)), list(range(-1, n - 1)), self.ranks
        heap = [(rank, i, symbols[i], symbols[i + 1]) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = left + right, "", after[j]
            merges += 1
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (rank := ranks.get((symbols[k], symbols[after[k]]))) is not None:
                    heapq.heappush(heap, (rank, k, symbols[k], symbols[after[k]]))
        return n - merges

    def piece(self, piece: str) -> int:
        count = self.pieces.get(piece)
        if count is None:
            count = self.merged_length(piece)
            if len(piece) < LONG:
                self.pieces[piece] = count
        return count

    def __missing__(self, word: str) -> int:
        if not word or word[0].isspace() or word[-1].isspace():
            return DEPENDS
        if len(self) >= MEMORY:
            self.clear()
            self.pieces.clear()
        count = sum(map(self.piece, PIECES.findall(f" {word}")))
        if len(word) < LONG:
            self[word] = count
        return count

    def plain(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        first, *rest = text.split(" ")
        count = sum(map(self.__getitem__, rest))
        if count >= DEPENDS or not first or first[-1].isspace():
            return sum(map(self.piece, PIECES.findall(text)))
        return count + sum(map(self.piece, PIECES.findall(first)))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special is None or not self.special.search(text):
            return self.plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.plain(p) for p in parts if p)


_counters: dict[str, PieceCounter] = {}


def counter(vocabulary: str) -> PieceCounter:
    """The counter of this Python worker, which outlives single tasks."""
    if vocabulary not in _counters:
        _counters.clear()
        _counters[vocabulary] = PieceCounter(vocabulary)
    return _counters[vocabulary]


def count_batches(batches: Iterator[pa.RecordBatch], vocabulary: Callable[[], str], text_col: str) -> Iterator[pa.RecordBatch]:
    count = counter(vocabulary()).count
    for batch in batches:
        at = batch.schema.get_field_index(text_col)
        counts = pa.array([count(x.as_py()) for x in batch.column(at)], pa.int64())
        kept = [i for i in range(batch.num_columns) if i != at]
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), counts], names=[*(batch.schema.names[i] for i in kept), "n_tokens"])


def add_token_counts(docs: DataFrame, vocabulary_file: str, text_col: str = "text") -> DataFrame:
    """Every row of `docs` with its n_tokens in place of the text; null and empty texts have none.

    `vocabulary_file` is a `tokenizers` JSON file with a byte-level BPE model.
    Its text, one to two megabytes, is broadcast. Special strings inside texts
    count as one token each. An n_tokens column of `docs` is replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    text = fresh(docs, "text_to_count")
    rest = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_tokens")), F.col(f"`{text_col}`").alias(text))
    schema = T.StructType([*(f for f in rest.schema if f.name != text), T.StructField("n_tokens", T.LongType())])
    return rest.mapInArrow(partial(count_batches, vocabulary=_Value(shared), text_col=text), schema)


class _Value:
    """Reads a broadcast inside tasks."""

    def __init__(self, shared) -> None:
        self.shared = shared

    def __call__(self) -> str:
        return self.shared.value
