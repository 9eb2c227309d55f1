"""Removal of long byte strings that occur more than once in a corpus.

A suffix array over a whole corpus does not fit a task, so the suffixes are
first brought together by content. Of every window (400 bytes) the 32-byte run
with the smallest hash is its anchor; equal windows have equal anchors at equal
places. Neighbouring windows with one anchor form a segment.

1. Segments are dealt out by anchor. Most anchors occur once and are done.
   Equal segments are repeats as a whole. What is left are segments that share
   an anchor but not all of their text.
2. The texts of these go into suffix arrays, one per bucket of anchors. A scan
   with a stack turns each array's common-prefix lengths into its interval
   tree. An interval whose members are preceded by different bytes is a maximal
   repeat, and each occurrence is listed with the longest one that holds it;
   the shorter ones are its `parent` groups.
3. A passage that very many texts share gives its anchors more segments than
   an array can hold. Their windows are compared by hash, in steps that Spark
   adds up: first about twenty neighbours at a time, by the bytes that all of them
   hold, then one by one where that leaves doubt.
4. All occurrences of a text are joined to it and cut out.

Texts are told apart by keys made of their content, so exact copies share one
list of repeats.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ntscope.llm.exact_dedup import text_or_empty
from ntscope.llm.text_keys import text_keys
from ntscope.llm.word_hash import byte_values, chunks, mix, prefix_sums, span_hash

ANCHOR = 32
#: Segments per bucket in the first step, about 32 MB.
BUCKET = 1_000_000
#: Most segments that one task takes whole; an anchor with very many can overfill its bucket.
FULL = 4 * BUCKET
#: Bytes of text per suffix array.
ARRAY_BYTES = 1 << 20
#: Most segments of one anchor in a suffix array.
SHARED = 2048
#: Neighbouring windows that are first compared together.
NEIGHBOURS = 20
SEGMENT = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("text_key", "<i8"), ("start", "<u4"), ("windows", "<u4"), ("copies", "<u4")])
WHOLE, COMPARE, COMPARE_WHOLE = 1, 2, 3


def segments(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, window: int, values: np.ndarray) -> np.ndarray:
    """The segments of some texts, which lie in `data` one after another."""
    count = len(data) - window + 1
    if count <= 0:
        return np.zeros(0, SEGMENT)
    sums = prefix_sums(values[data])
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hash(sums, at, at + ANCHOR)
    # Smallest hash of each window by doubling; the place breaks ties and is carried along.
    low = hashes >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    reach, width = 1, window - ANCHOR + 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[: len(low) - (width - reach)], low[width - reach :])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(keys)), np.diff(offsets))[:count]
    inside = np.flatnonzero(np.arange(count) + window <= offsets[row + 1])
    new = np.ones(len(inside), bool)
    new[1:] = (anchor[inside[1:]] != anchor[inside[:-1]]) | (np.diff(inside) != 1)
    first = inside[new]
    windows = np.diff(np.append(np.flatnonzero(new), len(inside)))
    found = np.zeros(len(first), SEGMENT)
    found["anchor"] = hashes[anchor[first]]
    found["content"] = mix(span_hash(sums, first, first + windows - 1 + window) + windows.astype(np.uint64))
    found["text_key"], found["start"], found["windows"], found["copies"] = keys[row[first]], first - offsets[row[first]], windows, 1
    return found


def segment_batches(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed segments by bucket. Those found twice in one chunk are known repeats: bucket -1.

    One of them goes on in their place, so a passage that many texts share is
    thinned out before the shuffle.
    """
    values = byte_values(fold_case=False)
    for batch in batches:
        text_keys = batch.column("text_key").to_numpy()
        for chunk in chunks(batch.column("text")):
            found = segments(chunk.data, chunk.offsets, text_keys[chunk.first_row : chunk.first_row + chunk.rows], window, values)
            if not len(found):
                continue
            _, first, group, copies = np.unique(found["content"], return_index=True, return_inverse=True, return_counts=True)
            known = found[copies[group] > 1]
            sent = found[first]
            sent["copies"] = np.minimum(copies, 2)
            bucket = (mix(sent["anchor"]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bucket, sent = bucket[order], sent[order]
            cut = np.flatnonzero(np.diff(bucket, prepend=-1))
            packed = [sent[a:b].tobytes() for a, b in zip(cut, np.append(cut[1:], len(sent)), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([*bucket[cut].tolist(), -1], pa.int64()), pa.array([*packed, known.tobytes()], pa.binary())], names=["bucket", "segments"])


MARKS = "anchor bigint, content bigint, text_key bigint, start bigint, windows bigint, mark int"


def marks(found: np.ndarray, mark: np.ndarray) -> pa.Table:
    columns = {name: pa.array(found[name].astype(np.int64) if found[name].dtype != np.uint64 else found[name].view(np.int64)) for name in SEGMENT.names if name != "copies"}
    return pa.table(columns | {"mark": pa.array(mark.astype(np.int32))})


def mark_bucket(bucket: pa.Table) -> pa.Table:
    """Segments of one bucket whose anchor occurs again, with what is known of them."""
    found = np.frombuffer(b"".join(bucket.column("segments").to_pylist()), SEGMENT)
    found = found[np.lexsort((found["start"], found["text_key"], found["content"], found["anchor"]))]
    _, by_content, copies = np.unique(found["content"], return_inverse=True, return_counts=True)
    total = np.bincount(by_content, weights=found["copies"])[by_content]
    whole = total > 1
    _, by_anchor = np.unique(found["anchor"], return_inverse=True)
    contents = np.ones(len(found), bool)
    contents[1:] = found["content"][1:] != found["content"][:-1]
    several = np.bincount(by_anchor, weights=contents)[by_anchor] > 1
    unsure = np.bincount(by_anchor, weights=~whole)[by_anchor] > 0
    mark = np.where(whole, np.where(several & unsure & contents, COMPARE_WHOLE, WHOLE), np.where(several, COMPARE, 0))
    return marks(found[mark > 0], mark[mark > 0])


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments as rows, with their copies as `mark`."""
    for batch in batches:
        for packed in batch.column("segments"):
            found = np.frombuffer(packed.as_py(), SEGMENT)
            yield from marks(found, found["copies"]).to_batches()


def mark_segments(packed: DataFrame) -> DataFrame:
    """What `mark_bucket` tells, found by grouping and joining rows, so that no task holds a bucket."""
    rows = packed.select("segments").mapInArrow(unpack_batches, MARKS).withColumnRenamed("mark", "copies")
    place = F.struct("text_key", "start")
    contents = rows.groupBy("anchor", "content").agg(F.sum("copies").alias("total"), F.min(place).alias("leader")).checkpoint()
    anchors = contents.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("several"), (F.min("total") == 1).alias("unsure"))
    known = contents.join(anchors, "anchor").filter("total > 1 or several").checkpoint()
    leads = F.col("several") & F.col("unsure") & (place == F.col("leader"))
    mark = F.when(F.col("total") == 1, COMPARE).when(leads, COMPARE_WHOLE).otherwise(WHOLE)
    return rows.join(known, ["anchor", "content"]).select("anchor", "content", "text_key", "start", "windows", mark.alias("mark"))


def cut_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments that are to be compared, once for copies that follow each other."""
    last = None
    for batch in batches:
        rows = []
        for text, key, wanted in zip(batch.column("text"), batch.column("text_key").to_pylist(), batch.column("wanted").to_pylist(), strict=True):
            if key == last:
                continue
            last = key
            data = text.as_py().encode()
            rows += [{**w, "text_key": key, "data": data[w["start"] : w["start"] + w["windows"] - 1 + window]} for w in wanted]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()), ("text_key", pa.int64()), ("data", pa.binary())]))


class SuffixArray:
    """Suffixes of some segments that begin a window, in order, with their common prefixes."""

    def __init__(self, texts: list[bytes], windows: np.ndarray, window: int) -> None:
        sizes = np.array([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
        n, ends = len(data) - 8, np.cumsum(sizes)
        end = np.repeat(ends, sizes)
        place = np.arange(n)
        eight = np.zeros(n, np.uint64)
        for i in range(8):
            eight = eight << np.uint64(8) | np.where(place + i < end, data[i : n + i], 255).astype(np.uint64)
        # Ranks of all runs of 8, 16, ... bytes. The end of a segment sorts after every byte.
        self.ranks, length = {8: np.unique(eight, return_inverse=True)[1].astype(np.int64)}, 8
        while 2 * length <= window:
            pair = self.ranks[length] * (n + 1) + self.rank_at(length, place + length, end)
            length *= 2
            self.ranks[length] = np.unique(pair, return_inverse=True)[1].astype(np.int64)
        self.segment = np.repeat(np.arange(len(texts)), windows)
        self.offset = np.arange(len(self.segment)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = (ends - sizes)[self.segment] + self.offset
        keys, at = [], 0
        for length in sorted(self.ranks, reverse=True):
            while at + length <= window:
                keys.append(self.ranks[length][starts + at])
                at += length
        rest, stop, longest = [], end[starts], max(self.ranks)
        for more in range(at, int(sizes.max(initial=0)), longest):
            rest.append(self.rank_at(longest, starts + more, stop))
        order = np.lexsort((*rest[::-1], *keys[::-1]))
        same = np.ones(len(order), bool)
        same[:1] = False
        for key in keys:
            same[1:] &= key[order[1:]] == key[order[:-1]]
        self.segment, self.offset, self.starts = self.segment[order], self.offset[order], starts[order]
        self.common = np.where(same, at, 0)
        pairs = np.flatnonzero(same)
        self.common[pairs] = self.extend(self.starts[pairs - 1], self.starts[pairs], at, data, end)
        # The runs compared so far leave out up to seven bytes of a window.
        self.common[self.common < window] = 0
        before = np.where(self.offset > 0, data[self.starts - 1].astype(np.int64), -1 - np.arange(len(order)))
        self.before = before

    def rank_at(self, length: int, place: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Rank of the run at each place, the highest of all beyond the segment's end."""
        last = len(self.ranks[length])
        return np.where(place < end, self.ranks[length][np.minimum(place, last - 1)], last)

    def extend(self, a: np.ndarray, b: np.ndarray, at: int, data: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Length of the common prefix of two suffixes that share `at` bytes."""
        common, last = np.full(len(a), at), len(end) - 1
        for length in [max(self.ranks), *sorted(self.ranks, reverse=True)]:
            x, y = a + common, b + common
            room = np.minimum(end[a] - x, end[b] - y) >= length
            x, y = np.minimum(x, last), np.minimum(y, last)
            common += length * (room & (self.ranks[length][x] == self.ranks[length][y]))
        for _ in range(7):
            x, y = a + common, b + common
            room = np.minimum(end[a] - x, end[b] - y) > 0
            common += room & (data[np.minimum(x, last)] == data[np.minimum(y, last)])
        return common

    def maximal_repeats(self) -> Iterator[tuple[int, int, int, list[int]]]:
        """(group, parent or -1, length, places in the array) of all maximal repeats.

        A place is listed with the longest repeat that holds it.
        """
        first = np.flatnonzero(self.common == 0)
        last = np.append(first[1:], len(self.common))
        left = np.minimum.reduceat(self.before, first) if len(first) else first
        right = np.maximum.reduceat(self.before, first) if len(first) else first
        group = 0
        for a, b in zip(*(x[(last - first > 1) & (left != right)].tolist() for x in (first, last)), strict=True):
            common, before = [*self.common[a + 1 : b].tolist(), 0], self.before[a:b].tolist()
            # An open interval: its prefix length, preceding byte (None: several), free places, child groups.
            stack: list[list] = []
            for i, upto in enumerate(common):
                node = [None, before[i], [a + i], []]
                while stack and stack[-1][0] > upto:
                    node = self.join(stack.pop(), node)
                    if node[1] is None:
                        yield from ((g, group, n, p) for g, n, p in node[3])
                        node[2], node[3] = [], [(group, node[0], node[2])]
                        group += 1
                if upto and stack and stack[-1][0] == upto:
                    stack[-1] = self.join(stack[-1], node)
                elif upto:
                    stack.append([upto, *node[1:]])
                else:
                    yield from ((g, -1, n, p) for g, n, p in node[3])

    @staticmethod
    def join(parent: list, child: list) -> list:
        before = parent[1] if parent[1] == child[1] else None
        return [parent[0], before, parent[2] + child[2], parent[3] + child[3]]


OCCURRENCES = "repeat string, parent string, text_key bigint, start bigint, length bigint"


def bucket_repeats(bucket: pa.Table, window: int) -> pa.Table:
    """Maximal repeats among the segments of one bucket, each of which may be listed more than once."""
    places = np.rec.fromarrays([bucket.column("text_key").to_numpy(), bucket.column("start").to_numpy()])
    bucket = bucket.take(np.unique(places, return_index=True)[1])
    texts, starts, keys = bucket.column("data").to_pylist(), bucket.column("start").to_numpy(), bucket.column("text_key").to_numpy()
    array = SuffixArray(texts, bucket.column("windows").to_numpy(), window)
    name = f"{bucket.column('bucket')[0].as_py()}-"
    rows: dict[str, list] = {"repeat": [], "parent": [], "text_key": [], "start": [], "length": []}
    for group, parent, length, places in array.maximal_repeats():
        at = np.array(places, np.int64)
        rows["repeat"] += [f"{name}{group}"] * len(at)
        rows["parent"] += [None if parent < 0 else f"{name}{parent}"] * len(at)
        rows["text_key"] += keys[array.segment[at]].tolist()
        rows["start"] += (starts[array.segment[at]] + array.offset[at]).tolist()
        rows["length"] += [length] * len(at)
    kinds = {"repeat": pa.string(), "parent": pa.string()}
    return pa.table({k: pa.array(v, kinds.get(k, pa.int64())) for k, v in rows.items()})


PIECES = "key bigint, content bigint, text_key bigint, segment bigint, first bigint, windows bigint"


def cut_pieces(data: np.ndarray, spans: list[tuple[int, int]], window: int, size: int, values: np.ndarray) -> np.ndarray:
    """Key, content, first window and number of windows of the pieces of one segment.

    Windows lie in one piece if their distance to the anchor, divided by `size`,
    is the same. The key is made of the bytes that all windows at these distances
    hold, so equal windows have equal keys.
    """
    sums = prefix_sums(values[data])
    at = np.arange(window - ANCHOR + 1)
    anchor = int(np.argmin(span_hash(sums, at, at + ANCHOR) >> np.uint64(32)))
    inside = np.concatenate([np.arange(first, first + windows) for first, windows in spans])
    block = (anchor - inside) // size
    new = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
    first, block, windows = inside[new], block[new], np.diff(np.append(new, len(inside)))
    low = anchor - block * size
    key = mix(span_hash(sums, low, low - size + 1 + window) + block.astype(np.uint64))
    content = mix(span_hash(sums, first, first + windows - 1 + window) + windows.astype(np.uint64))
    return np.stack([key.view(np.int64), content.view(np.int64), first, windows])


def piece_batches(batches: Iterator[pa.RecordBatch], window: int, size: int) -> Iterator[pa.RecordBatch]:
    """Pieces of whole segments, or of the listed spans of their windows."""
    values = byte_values(fold_case=False)
    for batch in batches:
        rows = batch.to_pylist()
        if not rows:
            continue
        found = [cut_pieces(np.frombuffer(r["data"], np.uint8), [(s["first"], s["windows"]) for s in r.get("spans") or [{"first": 0, **r}]], window, size, values) for r in rows]
        counts = [f.shape[1] for f in found]
        key, content, first, windows = np.concatenate(found, axis=1)
        text_key, segment = (np.repeat(np.array([r[c] for r in rows], np.int64), counts) for c in ("text_key", "start"))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key, content, text_key, segment, first, windows)], names=["key", "content", "text_key", "segment", "first", "windows"])


def recurring(pieces: DataFrame) -> DataFrame:
    """Pieces whose key occurs at several places, and whether their contents differ."""
    place = F.struct("text_key", F.col("segment") + F.col("first"))
    keys = pieces.groupBy("key").agg((F.min(place) != F.max(place)).alias("again"), (F.min("content") != F.max("content")).alias("differ"))
    return pieces.join(keys.filter("again").select("key", "differ").checkpoint(), "key")


def shared_windows(cut: DataFrame, window: int) -> DataFrame:
    """Repeats among segments of which too many share an anchor, as `OCCURRENCES`."""
    pieces = recurring(cut.mapInArrow(lambda batches: piece_batches(batches, window, NEIGHBOURS), PIECES)).checkpoint()
    doubtful = pieces.filter("differ").groupBy("text_key", F.col("segment").alias("start")).agg(F.collect_set(F.struct("first", "windows")).alias("spans"))
    again = cut.select("text_key", "start", "data").join(doubtful, ["text_key", "start"])
    single = recurring(again.mapInArrow(lambda batches: piece_batches(batches, window, 1), PIECES))
    return pieces.filter("not differ").unionByName(single).select(
        F.hex("key").alias("repeat"), F.lit(None).cast("string").alias("parent"), "text_key", (F.col("segment") + F.col("first")).alias("start"), (F.col("windows") - 1 + window).alias("length")
    )


def saved(rows: DataFrame) -> DataFrame:
    """The rows, written compressed to the session's shared folder and read from there."""
    path = f"{rows.sparkSession.sparkContext.getCheckpointDir()}/segments-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def repeated_strings(docs: DataFrame, text_key: Callable[[Column], Column], text_col: str = "text", window: int = 400) -> DataFrame:
    """Repeats of at least `window` bytes: repeat, parent, text_key, start and length in bytes.

    `text_key` gives the key of a text, see `text_keys`. Equal segments carry the hash of their
    content as `repeat`. A repeat longer than a segment is a chain of
    overlapping ones. Null is the empty text, and matches never cross texts.
    """
    texts = docs.select(text_or_empty(text_col).alias("text")).withColumn("text_key", text_key(F.col("text")))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 2 * total // window // BUCKET
    packed = texts.mapInArrow(lambda batches: segment_batches(batches, window, buckets), "bucket bigint, segments binary").checkpoint()
    sizes = packed.filter("bucket >= 0").groupBy("bucket").agg(F.sum(F.octet_length("segments")).alias("size"))
    full = sizes.filter(F.col("size") > FULL * SEGMENT.itemsize).select("bucket").checkpoint()
    marked = packed.filter("bucket >= 0").join(full, "bucket", "left_anti").groupBy("bucket").applyInArrow(lambda bucket: mark_bucket(bucket), MARKS)
    marked = marked.unionByName(mark_segments(packed.join(full, "bucket", "left_semi"))).checkpoint()
    whole = packed.filter("bucket < 0").select("segments").mapInArrow(unpack_batches, MARKS).withColumn("mark", F.lit(WHOLE)).unionByName(marked.filter(F.col("mark") != COMPARE))

    compare = marked.filter(F.col("mark") != WHOLE)
    crowded = compare.groupBy("anchor").agg(F.count(F.lit(1)).alias("crowd")).filter(F.col("crowd") > SHARED).checkpoint()
    compare = compare.join(crowded, "anchor", "left")
    size = compare.filter("crowd is null").agg(F.sum(F.col("windows") + window)).first()[0] or 0
    bucket = F.when(F.col("crowd").isNull(), F.pmod(F.xxhash64("anchor"), F.lit(1 + size // ARRAY_BYTES)))
    wanted = compare.groupBy("text_key").agg(F.collect_list(F.struct(bucket.alias("bucket"), "start", "windows")).alias("wanted")).checkpoint()
    # Copies of a text stand together, so that their segments are cut once in a task.
    copies = texts.join(wanted, "text_key").sortWithinPartitions("text_key")
    cut = saved(copies.mapInArrow(lambda batches: cut_batches(batches, window), "bucket bigint, start bigint, windows bigint, text_key bigint, data binary"))
    partial = cut.filter("bucket is not null").groupBy("bucket").applyInArrow(lambda bucket: bucket_repeats(bucket, window), OCCURRENCES)
    partial = partial.unionByName(shared_windows(cut.filter("bucket is null"), window))
    equal = whole.select(F.hex("content").alias("repeat"), F.lit(None).cast("string").alias("parent"), "text_key", "start", (F.col("windows") - 1 + window).alias("length"))
    return equal.unionByName(partial)


def remove_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed spans out of each text."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data, kept, upto, removed, runs = text.as_py().encode(), [], 0, 0, 0
            end = -1
            for span in sorted((s["start"], s["start"] + s["length"]) for s in spans.as_py() or ()):
                if span[0] > end:
                    kept.append(data[upto : span[0]])
                    runs += 1
                    end = span[0]
                removed += max(0, span[1] - end)
                end = upto = max(end, span[1])
            kept.append(data[upto:])
            rows.append((len(data), removed, runs, hashlib.sha256(b"".join(kept)).hexdigest(), b"".join(kept)))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 400) -> DataFrame:
    """One row per row of `docs`: id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes.

    Every byte inside a string of `window` bytes that also starts elsewhere is
    removed, at all its places. What is left may end inside a character.
    """
    text_key = text_keys(docs, text_or_empty(text_col))
    spans = repeated_strings(docs, text_key, text_col, window).groupBy("text_key", "start").agg(F.max("length").alias("length"))
    by_text = spans.groupBy("text_key").agg(F.collect_list(F.struct("start", "length")).alias("spans")).checkpoint()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(text_col).alias("text")).withColumn("text_key", text_key(F.col("text")))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return rows.join(by_text, "text_key", "left").select("id", "text", "spans").mapInArrow(remove_batches, schema).withColumnRenamed("id", id_col)
