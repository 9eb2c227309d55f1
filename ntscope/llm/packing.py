"""Packing token sequences of a fixed capacity with next to no padding.

Lengths fall into reciprocal classes: a class k holds pieces of capacity // k
tokens, and k of them fill a sequence. Documents are cut to such lengths:
whole sequences first, then the largest class that fits what is left, and so
on, about three cuts per document. Every sequence of a class thus holds the
same number of pieces, and where a piece goes follows from its rank within
its class. Tasks rank their own pieces; only the tasks' piece counts per class
are brought together. The pieces that do not fill a last sequence of their
class are fewer than `leftover_bound(capacity)` however large the table is
(about 10,000 for 2,048 tokens), and one task places those by first fit.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ntscope.llm.token_counts import byte_symbols

#: Remembered words per Python worker, about 50 MB with their pieces.
MEMORY = 200_000
#: Longer words are encoded anew each time.
LONG = 100
WORD_END = "</w>"
#: What the vocabulary file's own splitter makes of a text without white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: White space to Python but not to the tokenizer.
CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")


def lower(word: str) -> str:
    """Lower case by single characters, as the tokenizer has it: a capital sigma never becomes a final one."""
    return word.replace("\u03a3", "\u03c3").lower()


class WordIds(dict):
    """Token ids (little-endian 32-bit) of words, encoded when first asked for.

    White space always separates tokens in vocabularies with word ends, so a
    text's ids are those of its words in turn. Words are encoded with the file's
    ranks; a line feed, which no word holds, takes the place of the word end.
    """

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        parsed = json.loads(vocabulary)
        self.whole = Tokenizer.from_str(vocabulary)
        self.special = [t["content"] for t in parsed["added_tokens"]]
        byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
        ranks = {}
        for token, number in parsed["model"]["vocab"].items():
            if token not in self.special:
                ends = token.endswith(WORD_END) and len(token) > len(WORD_END)
                ranks[bytes(byte[c] for c in (token.removesuffix(WORD_END) if ends else token)) + b"\n" * ends] = number
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.pieces: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = np.array(self.encoding.encode_ordinary(f"{piece}\n"), "<u4").tobytes()
            if len(piece) < LONG:
                self.pieces[piece] = ids
        return ids

    def exactly(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
            self.pieces.clear()
        if any(s in word for s in self.special) or not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            # Characters newer than Python's tables may be letters to the tokenizer.
            ids = self.exactly(word)
        else:
            ids = b"".join(map(self.piece, PIECES.findall(lower(unicodedata.normalize("NFC", word)))))
        if len(word) < LONG:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in CONTROLS):
            return self.exactly(text)
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[str, WordIds] = {}


def encoder(vocabulary: str) -> WordIds:
    """The encoder of this Python worker, which outlives single tasks."""
    if vocabulary not in _encoders:
        _encoders.clear()
        _encoders[vocabulary] = WordIds(vocabulary)
    return _encoders[vocabulary]


def cut_lengths(length: int, capacity: int) -> list[int]:
    """Pieces of whole sequences, then of capacity // k tokens, that add up to `length`."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = -(-capacity // rest)
        while capacity // k > rest:
            k += 1
        pieces.append(capacity // k)
        rest -= capacity // k
    return pieces


def leftover_bound(capacity: int) -> int:
    """More pieces than can be left over after filling whole sequences."""
    return sum(capacity // size for size in {capacity // k for k in range(1, capacity + 1)})


def cut_batches(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Cut each document into pieces and rank them within this task by length."""
    encode = encoder(vocabulary.value).encode
    end = np.array([end_id], "<u4").tobytes()
    seen: dict[int, int] = {}
    cuts: dict[int, list[int]] = {}
    for batch in batches:
        source, start, length, crc, total, rank = [], [], [], [], [], []
        for row, text in enumerate(batch.column("text")):
            ids = memoryview(encode(text.as_py()) + end)
            n, at = len(ids) // 4, 0
            if n not in cuts:
                cuts[n] = cut_lengths(n, capacity)
            for size in cuts[n]:
                source.append(row)
                start.append(at)
                length.append(size)
                crc.append(zlib.crc32(ids[4 * at : 4 * (at + size)]))
                total.append(n)
                rank.append(nth := seen.get(size, 0))
                seen[size] = nth + 1
                at += size
        columns = [batch.column("doc_id").take(pa.array(source, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total, rank))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank"])


def first_fit(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Place a bounded number of pieces, longest first, into the first sequence with room."""
    pieces = pieces.sort_values(["length", "nth"], ascending=[False, True], kind="stable").reset_index(drop=True)
    room: list[int] = []
    sequence, offset = [], []
    full = 0
    for size in pieces["length"]:
        while full < len(room) and room[full] == 0:
            full += 1
        at = next((i for i in range(full, len(room)) if room[i] >= size), len(room))
        if at == len(room):
            room.append(capacity)
        sequence.append(at)
        offset.append(capacity - room[at])
        room[at] -= size
    return pieces.assign(sequence_id=pieces["base"] + np.array(sequence, "int64"), offset=np.array(offset, "int64"))


def pack_documents(docs: DataFrame, vocabulary_file: str, end_id: int = 1, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document's tokens are its ids by the `tokenizers` file (a BPE model with
    word ends), then `end_id`; a null or empty text is that id alone. Rows with
    equal or null ids are packed like any others. The vocabulary text, under
    two megabytes, is broadcast. No table of rows, no sequence.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    cut = rows.mapInArrow(
        partial(cut_batches, vocabulary=shared, end_id=end_id, capacity=capacity),
        f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, rank bigint",
    )
    pieces = cut.withColumn("task", F.spark_partition_id()).checkpoint()

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    # At most as many rows as there are classes, about 2 * sqrt(capacity).
    per_sequence = F.floor(F.lit(capacity) / F.col("length"))
    lower = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    classes = (
        by_task.groupBy("length").agg(F.sum("n").alias("n"))
        .select("length", per_sequence.alias("each"), F.floor(F.col("n") / per_sequence).alias("sequences"))
        .select("length", "each", "sequences", F.coalesce(F.sum("sequences").over(lower), F.lit(0)).alias("base"))
        .collect()
    )
    after_all = sum(c["sequences"] for c in classes)
    class_table = spark.createDataFrame([tuple(c) for c in classes], "length bigint, each bigint, sequences bigint, base bigint")

    placed = pieces.join(before, ["length", "task"]).join(F.broadcast(class_table), "length").withColumn("nth", F.col("before") + F.col("rank"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    fits = F.col("nth") < F.col("sequences") * F.col("each")
    filled = placed.filter(fits).select(
        *columns,
        (F.col("base") + F.floor(F.col("nth") / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("nth") % F.col("each") * F.col("length")).alias("offset"),
    )
    rest = placed.filter(~fits).select(*columns, "nth", F.lit(after_all).cast("long").alias("base"))
    last = rest.groupBy("base").applyInPandas(
        lambda group: first_fit(group, capacity)[[*columns, "sequence_id", "offset"]], filled.schema
    )
    return filled.unionByName(last).withColumnRenamed("doc_id", id_col)
