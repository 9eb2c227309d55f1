"""Text quality scores learned from trusted good documents and unlabelled ones.

Positive-unlabelled learning: a logistic model over the make-up of a text (kinds
of characters, word lengths, repetition) is fitted to minimise the non-negative
unbiased risk

    prior * R(good, +1) + max(0, R(unlabelled, -1) - prior * R(good, -1)),

so no example of a bad document is needed. The prior, the share of good
documents among the unlabelled, is estimated from both samples unless given.
Fitting takes bounded samples of both kinds, drawn by id hash, to the driver;
scoring runs over every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ntscope.llm.columns import fresh
from ntscope.llm.word_hash import NON_SPACE, byte_values, chunks, words

#: Most documents of each kind, good and unlabelled, that a model is fitted on.
SAMPLE = 20_000
#: Bound of the error of a share, times the root of the sample's size, that holds in 9 of 10 cases.
DOUBT = 1.36
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t\r",
    "line": b"\n",
    "stop": b".?",
    "comma": b",;:",
    "shout": b"!",
    "quote": b"'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "other": bytes(range(128, 256)),
}


def count_rows(kind: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(kind, dtype=np.int64)])
    return np.diff(total[offsets]).astype(float)


def features(column: pa.Array) -> np.ndarray:
    """A row per text: shares of character kinds, word lengths, repetition and length."""
    parts = [np.zeros((0, len(KINDS) + 7))]
    values = byte_values(fold_case=True)
    for chunk in chunks(column):
        size = np.maximum(np.diff(chunk.offsets), 1)
        shares = []
        for members in KINDS.values():
            table = np.zeros(256, bool)
            table[np.frombuffer(members, np.uint8)] = True
            shares.append(count_rows(table[chunk.data], chunk.offsets) / size)
        found = words(chunk, NON_SPACE, values)
        n = np.maximum(found.per_row(), 1)
        length = found.last - found.first
        ends = chunk.data[found.last - 1] if len(length) else np.zeros(0, np.uint8)
        letters = (ends >= 128) | ((ends | 32) >= 97) & ((ends | 32) <= 122)
        distinct = distinct_rows(found.row, found.hash)
        by_word = [count_rows(x, found.row_starts) / n for x in (length, length == 1, length > 15, ~letters)]
        repeated = 1 - np.bincount(distinct.astype(np.int64), minlength=chunk.rows) / n
        parts.append(np.column_stack([*shares, *by_word, repeated, np.log1p(n), found.per_row() == 0]))
    return np.concatenate(parts)


def distinct_rows(row: np.ndarray, hash_: np.ndarray) -> np.ndarray:
    """The row of every distinct (row, word)."""
    order = np.lexsort((hash_, row))
    row, hash_ = row[order], hash_[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hash_[1:] != hash_[:-1])
    return row[new]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def expand(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised features, their squares and a constant."""
    z = np.clip((x - centre) / scale, -6, 6)
    return np.column_stack([z, z * z / 6, np.ones(len(z))])


@dataclass
class QualityModel:
    """Weights over expanded features; without weights every text scores `prior`."""

    prior: float
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(x), self.prior)
        return sigmoid(expand(x, self.centre, self.scale) @ self.weights)


def fit(
    good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05, penalty: float = 1e-4, against_unlabelled: bool = False
) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss by Adam over all rows.

    `against_unlabelled` takes all unlabelled texts as bad, which tells the samples apart.
    """
    if not len(good) or not len(unlabelled):
        return QualityModel(prior)
    both = np.concatenate([good, unlabelled])
    centre, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
    p, u = expand(good, centre, scale), expand(unlabelled, centre, scale)
    w, m, v = (np.zeros(p.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        at_p, at_u = sigmoid(p @ w), sigmoid(u @ w)
        as_bad = np.logaddexp(0, u @ w).mean() - prior * np.logaddexp(0, p @ w).mean()
        of_bad = u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p)
        of_good = -prior * (p.T @ (1 - at_p)) / len(p)
        # Below zero the model has begun to tell good samples from good unlabelled ones: step back.
        gradient = (of_good + of_bad if as_bad >= 0 else -of_bad) + penalty * w
        if against_unlabelled:
            gradient = (u.T @ at_u / len(u) - p.T @ (1 - at_p) / len(p)) / 2 + penalty * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(prior, centre, scale, w)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, kept: float = 0.85) -> float:
    """The share of good texts among the unlabelled ones.

    A model that tells both samples apart is fitted on half of each. Unlabelled
    texts above a score are at least the prior's share of the good ones above it,
    and hardly more where bad texts seldom score so high. Of the scores that leave at least `kept`
    of the good texts above them, that one is taken which bounds the prior lowest, sampling error
    included (after Garg et al., "Mixture Proportion Estimation and PU Learning: A Modern
    Approach", 2021). The halves then change places, and the mean counts.
    """
    if len(good) < 2 or len(unlabelled) < 2:
        return 1.0
    found = []
    for own, other in ((0, 1), (1, 0)):
        apart = fit(good[own::2], unlabelled[own::2], 0.5, steps=500, against_unlabelled=True)
        of_good, of_unlabelled = np.sort(apart.score(good[other::2])), np.sort(apart.score(unlabelled[other::2]))
        share, base = (1 - np.searchsorted(scores, of_good) / len(scores) for scores in (of_unlabelled, of_good))
        error = DOUBT / np.sqrt(len(of_good)) + DOUBT / np.sqrt(len(of_unlabelled))
        at = np.argmin(np.where(base >= kept, (share + error) / base, np.inf))
        found.append(min(share[at] / base[at], 1.0))
    return float(np.mean(found))


def sampled_features(docs: DataFrame, ids: DataFrame, sample: int, id_col: str, text_col: str) -> np.ndarray:
    """Features of the `sample` documents whose ids hash lowest; at most that many ids are broadcast."""
    chosen = ids.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).join(F.broadcast(chosen), "id")
    rows = texts.mapInArrow(feature_batches, "x array<double>").limit(4 * sample).toPandas()["x"]
    return np.stack(rows.to_list()) if len(rows) else np.zeros((0, 1))


def feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = features(batch.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64()))], names=["x"])


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on documents labelled 1 in `labels` and documents that `labels` does not name.

    Other labels are not looked at. With no good or no unlabelled document, every text scores the
    prior, which is 1 unless given.
    """
    marks = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label")).filter("id is not null and label is not null")
    good = sampled_features(docs, marks.filter("label = 1"), sample, id_col, text_col)
    others = docs.select(F.col(f"`{id_col}`").alias("id")).filter("id is not null").join(labels.select(F.col(f"`{id_col}`").alias("id")), "id", "left_anti")
    unlabelled = sampled_features(docs, others, sample, id_col, text_col)
    return fit(good, unlabelled, estimate_prior(good, unlabelled) if prior is None else prior)


def score_batches(batches: Iterator[pa.RecordBatch], model: QualityModel, text_col: str, score_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = model.score(features(batch.column(text_col)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], names=[*batch.schema.names, score_col])


def add_scores(docs: DataFrame, model: QualityModel, text_col: str = "text") -> tuple[DataFrame, str]:
    """`docs` with a score from 0 to 1 (null texts count as empty), and that column's name."""
    score_col = fresh(docs, "quality_score")
    schema = T.StructType([*docs.schema, T.StructField(score_col, T.DoubleType())])
    return docs.mapInArrow(partial(score_batches, model=model, text_col=text_col, score_col=score_col), schema), score_col


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that score `threshold` or more."""
    scored, score_col = add_scores(docs, model, text_col)
    return scored.filter(F.col(score_col) >= threshold).select(*(F.col(f"`{c}`") for c in docs.columns))
