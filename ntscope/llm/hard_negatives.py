"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Components are scaled and rounded down to integers, and a row's score is its inner product with
the anchor. Every row stores its angles to a few reference directions. The angle between two
vectors is at least the difference and at most the sum of their angles to any reference, which
bounds their cosine and, with both lengths, their score. Rows lie sorted by angle, so one bound
holds for a run of them, and only runs whose bounds reach a wanted window are scored.

Anchors come in blocks of a fixed size. A block is sent to all tasks and read against all rows
twice: for its positives, then for the negatives in the window below each positive. Tasks keep
the best rows per window only, so neither a frequent label nor a crowd of equal vectors gathers.

Rows with a null label or a null, empty or non-finite vector take no part, nor do vectors so
long that scores would not fit 64 bits. Shorter vectors count as padded with zeros. Rows with
an anchor's own id are never its positives; repeated rows count as often as they occur.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ntscope.operators.numbering import number_rows
from ntscope.session import work_dir

ROW = "id bigint, label bigint, anchor boolean, vector array<bigint>, angles array<double>, length double"
FOUND = "place bigint, anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"

#: Rows that share one bound, and waiting rows before the best are picked.
RUN, WAITING = 512, 200_000
#: Scores beyond this do not fit.
LIMIT = 2**62


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def angles_to(directions: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Angle of every vector to every direction of length 1; a right angle for vectors without length."""
    return np.arccos(np.clip(vectors @ directions.T / np.where(lengths > 0, lengths, 1)[:, None], -1, 1))


def reference_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` vectors of the sample, each in the middle of the most vectors not yet near one."""
    lengths = np.linalg.norm(sample, axis=1)
    unit = sample[lengths > 0] / lengths[lengths > 0][:, None]
    near = unit @ unit.T > math.cos(math.pi / 6)
    chosen = []
    while len(chosen) < count and near.any():
        chosen.append(int(near.sum(axis=1).argmax()))
        near[:, near[chosen[-1]]] = False
    return unit[chosen] if chosen else np.eye(1, sample.shape[1])


def store_angles(batches: Iterator[pa.RecordBatch], directions: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """Integer vectors with their angles and lengths, as `ROW`."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = np.floor(matrix(batch["vector"]) * scale)
        lengths = np.linalg.norm(vectors, axis=1)
        fits = lengths < math.sqrt(LIMIT)
        vectors, lengths = vectors[fits], lengths[fits]
        kept = batch.filter(pa.array(fits))
        yield pa.RecordBatch.from_arrays(
            [kept["id"], kept["label"], kept["anchor"], pa.array(list(vectors.astype(np.int64)), pa.list_(pa.int64())),
             pa.array(list(angles_to(directions, vectors, lengths)), pa.list_(pa.float64())), pa.array(lengths)],
            ["id", "label", "anchor", "vector", "angles", "length"],
        )


@dataclass
class Rows:
    """A batch of stored rows as arrays."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> Rows:
        if isinstance(batch, pa.Table):
            batch = batch.combine_chunks().to_batches()[0]
        numbers = [batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label", "length")]
        return cls(numbers[0], numbers[1], matrix(batch["vector"]), matrix(batch["angles"]), numbers[2])

    def run(self, start: int) -> Rows:
        part = slice(start, start + RUN)
        return Rows(self.ids[part], self.labels[part], self.vectors[part], self.angles[part], self.lengths[part])


@dataclass
class Search:
    """What a block of anchors looks for: per anchor, windows of scores with either end included."""

    anchors: Rows
    same_label: bool
    low: np.ndarray
    high: np.ndarray
    positive_ids: np.ndarray
    keep: int


def score_bounds(anchors: Rows, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Per anchor, numbers that no score of these rows lies below and above."""
    least, most = rows.angles.min(axis=0), rows.angles.max(axis=0)
    apart = np.maximum(anchors.angles - most, least - anchors.angles).max(axis=1).clip(0)
    reach = np.minimum(anchors.angles + most, 2 * math.pi - anchors.angles - least).min(axis=1).clip(0, math.pi)
    shortest, longest = rows.lengths.min(), rows.lengths.max()
    above, below = np.cos(apart), np.cos(reach)
    above = above * np.where(above > 0, longest, shortest) * anchors.lengths
    below = below * np.where(below > 0, shortest, longest) * anchors.lengths
    # Stored angles and lengths are rounded, by far less than this.
    slack = 1 + 1e-6 * longest * anchors.lengths
    return below - slack, above + slack


def scores(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact integer inner products, in the fastest type that holds sums up to `largest`."""
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def best(place: np.ndarray, score: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first `keep` of every place, and their ranks from 0."""
    order = np.lexsort((ids, -score, place))
    starts = np.flatnonzero(np.diff(place[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < keep], rank[rank < keep]


def search_rows(batches: Iterator[pa.RecordBatch], sent: Broadcast) -> Iterator[pa.RecordBatch]:
    """The best rows of this task for every window of every anchor, as `FOUND`."""
    search: Search = sent.value
    anchors, windows = search.anchors, search.low.shape[1]
    low = search.low.copy()
    found = [np.empty((3, 0), np.int64)]

    def pick() -> None:
        place, score, ids = np.concatenate(found, axis=1)
        chosen, rank = best(place, score, ids, search.keep)
        found[:] = [np.stack([place, score, ids])[:, chosen]]
        full = found[0][:, rank == search.keep - 1]
        low.flat[full[0]] = full[1]

    for batch in batches:
        if not batch.num_rows:
            continue
        everything = Rows.of(batch)
        for start in range(0, len(everything.ids), RUN):
            rows = everything.run(start)
            least, most = low.min(axis=1), search.high.max(axis=1)
            below, above = score_bounds(anchors, rows)
            near = np.flatnonzero((above >= least) & (below <= most))
            if not len(near):
                continue
            products = scores(anchors.vectors[near], rows.vectors, anchors.lengths.max() * rows.lengths.max())
            wanted = (products >= least[near, None]) & (products <= most[near, None])
            wanted &= (anchors.labels[near, None] == rows.labels) == search.same_label
            if search.same_label:
                wanted &= anchors.ids[near, None] != rows.ids
            which, row = np.nonzero(wanted)
            score, which = products[which, row], near[which]
            for window in range(windows):
                inside = (score >= low[which, window]) & (score <= search.high[which, window])
                found.append(np.stack([which[inside] * windows + window, score[inside], rows.ids[row[inside]]]))
            if sum(f.shape[1] for f in found[1:]) > max(WAITING, found[0].shape[1]):
                pick()
    pick()
    place, score, ids = found[0]
    anchor, window = place // windows, place % windows
    columns = [place, anchors.ids[anchor], search.positive_ids[anchor, window], search.high[anchor, window], ids, score]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["place", "anchor_id", "positive_id", "positive_score", "id", "score"])


def first_rows(rows: DataFrame, search: Search) -> DataFrame:
    """The first rows of every window over all tasks, with their `rank` from 1."""
    sent = rows.sparkSession.sparkContext.broadcast(search)
    found = rows.mapInArrow(lambda batches: search_rows(batches, sent), FOUND)
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= search.keep)


def windows_below(positives: pa.Table, anchors: Rows, count: int, keep: int, percent: int) -> Search:
    """Windows from `percent` of each positive's score up to the score itself."""
    low = np.full((len(anchors.ids), count), LIMIT)
    high, ids = -low, np.zeros_like(low)
    place, rank, score, found = (positives[c].to_numpy() for c in ("place", "rank", "score", "id"))
    low[place, rank - 1] = [-(-percent * s // 100) for s in score.tolist()]
    high[place, rank - 1] = score
    ids[place, rank - 1] = found
    return Search(anchors, False, low, high, ids, keep)


def stored_rows(vectors: DataFrame, anchor: Column, id_col: str, vector_col: str, label_col: str, scale: int, references: int, sample: int) -> DataFrame:
    """The rows that take part, with their angles, sorted by angle within each task."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{label_col}`").cast("bigint").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), vector.alias("vector"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    some = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    directions = reference_directions(matrix(some) if len(some) else np.zeros((1, width)), references)
    stored = rows.mapInArrow(lambda batches: store_angles(batches, directions, scale), ROW)
    nearest = F.array_min("angles")
    return stored.sortWithinPartitions(F.array_position("angles", nearest), nearest).checkpoint()


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    references: int = 8,
    sample: int = 1000,
    block: int = 8192,
) -> DataFrame:
    """`RESULT`: per anchor and positive, the first `negatives` rows of another label in its window.

    `anchor` tells which rows are anchors. An anchor's positives are the `positives` best other
    rows of its label; higher scores come first, then smaller ids. A negative scores at least
    `percent` of the positive and no more than it. `sample` rows choose the reference directions,
    which affect speed alone. Each block's result is saved in the session's shared folder.
    """
    spark = vectors.sparkSession
    out = work_dir(spark, "hard_negatives", uuid.uuid4().hex)
    rows = stored_rows(vectors, anchor, id_col, vector_col, label_col, scale, references, sample)
    anchors = number_rows(rows.where("anchor"), [F.asc("id"), F.asc("label"), F.asc("vector")], "number", 0).checkpoint()
    for start in range(0, anchors.count(), block):
        own = Rows.of(anchors.where(F.col("number").between(start, start + block - 1)).toArrow())
        everything = np.full((len(own.ids), 1), LIMIT)
        best_same = first_rows(rows, Search(own, True, -everything, everything, everything, positives)).toArrow()
        search = windows_below(best_same, own, positives, negatives, percent)
        first_rows(rows, search).select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.parquet(f"{out}/{start}")
    if anchors.isEmpty():
        return spark.createDataFrame([], RESULT)
    return spark.read.schema(RESULT).parquet(f"{out}/*")
