"""Document quality learned from preference pairs (Bradley-Terry ranking).

A document's worth is a weighted sum of features of its whole text.  The
weights come from pairs of labelled documents, one good and one bad: the
logistic loss on the difference of their features makes the good one worth
more.  The quantile of the labelled documents' worths that separates the
labels best is the cut, which the score puts at 0.7.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import hashing as H
from shelfwise.llm.staging import read_table, stage

CUT_SCORE = 0.7
# Bounds of the fit: labelled documents whose features are gathered, and pairs drawn from them.
MAX_LABELLED = 20_000
PAIRS = 60_000

# Byte classes: each ASCII mark on its own, then capitals, small letters, digits, control characters and non-ASCII bytes.
_CLASS = np.arange(256)
for _low, _high, _name in ((65, 91, 65), (97, 123, 97), (48, 58, 48), (0, 32, 0), (127, 256, 127)):
    _CLASS[_low:_high] = _name
_CLASS[10] = 10
_, _CLASS = np.unique(_CLASS, return_inverse=True)
N_CLASSES = int(_CLASS.max()) + 1


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text; a text without words has zeros for all that count words."""
    data, starts = H.joined_bytes(texts)
    n, sizes = len(texts), np.diff(starts)
    owner = np.repeat(np.arange(n), sizes)
    shares = np.bincount(owner * N_CLASSES + _CLASS[data], minlength=n * N_CLASSES).reshape(n, N_CLASSES) / sizes[:, None]
    hashes, begin, end, first = H.words(texts)
    words = np.diff(first)
    some = np.maximum(words, 1)
    kinds = np.diff(H.distinct(hashes, first)[1])
    runs, run_bounds = H.shingles(hashes, first, 3)
    run_kinds = np.diff(H.distinct(runs, run_bounds)[1])
    again = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]]))]) if len(hashes) else np.zeros(1)
    letters = np.concatenate([[0], np.cumsum(end - begin)])
    counted = [
        np.log1p(words),
        (letters[first[1:]] - letters[first[:-1]]) / some,
        kinds / some,
        run_kinds / np.maximum(np.diff(run_bounds), 1),
        (again[first[1:]] - again[first[:-1]]) / some,
    ]
    return np.column_stack([np.sqrt(shares), *counted])


class RankingModel(NamedTuple):
    """Feature scaling, weights, and the line from a document's worth to the logit of its score."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        worth = np.clip((text_features(texts) - self.centre) / self.scale, -8, 8) @ self.weights
        return 1 / (1 + np.exp(-np.clip(worth - self.cut + np.log(CUT_SCORE / (1 - CUT_SCORE)), -50, 50)))


def fit_pairs(features: np.ndarray, good: np.ndarray, seed: int = 5, steps: int = 25, ridge: float = 1e-3) -> RankingModel:
    """Weights from ``PAIRS`` random (good, bad) pairs by Newton steps on the logistic loss.

    Without both labels there is nothing to rank: every text then scores ``CUT_SCORE``.
    """
    centre, scale = features.mean(axis=0) if len(features) else np.zeros(features.shape[1]), np.ones(features.shape[1])
    if good.all() or not good.any():
        return RankingModel(centre, scale, np.zeros(features.shape[1]), 0.0)
    scale = features.std(axis=0) + 1e-3
    rows = np.clip((features - centre) / scale, -8, 8)
    rng = np.random.default_rng(seed)
    difference = rows[rng.choice(np.flatnonzero(good), PAIRS)] - rows[rng.choice(np.flatnonzero(~good), PAIRS)]
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -50, 50)))
        slope = difference.T @ lost / PAIRS - ridge * weights
        curve = (difference * (lost * (1 - lost))[:, None]).T @ difference / PAIRS + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    worth = rows @ weights
    order = np.argsort(worth)
    below = np.concatenate([[0], np.cumsum(good[order])]) + np.concatenate([np.cumsum(~good[order][::-1])[::-1], [0]])
    share = float(np.mean(np.flatnonzero(below == below.min()))) / len(worth)
    return RankingModel(centre, scale, weights, float(np.quantile(worth, share)))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> RankingModel:
    """Fit on ``labels`` (doc_id, quality 0 or 1), at most ``max_labelled`` of them chosen by hash.

    Only ids are chosen and only features reach the driver.  Rows whose
    ``quality`` is NULL or whose document is missing are passed over.
    """
    usable = labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    chosen = stage(usable.orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id", "quality").limit(max_labelled), "quality-labels")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in H.text_slices(batch.column(1)):
                rows = text_features(texts)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), lists], names=["quality", "features"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("quality", "text").mapInArrow(features, "quality int, features array<double>").toArrow()
    width = N_CLASSES + 5
    matrix = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, width) if len(rows) else np.zeros((0, width))
    order = np.lexsort(matrix.T)  # the order in which rows arrive must not matter
    return fit_pairs(matrix[order], rows["quality"].to_numpy()[order] == 1)


def score_quality(docs: DataFrame, model: RankingModel) -> DataFrame:
    """(doc_id, score): the score of each whole ``text``, between 0 and 1; NULL counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in H.text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(model.scores(texts))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: RankingModel) -> DataFrame:
    """The rows of ``docs`` that score ``CUT_SCORE`` or more, all columns unchanged."""
    text_at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in H.text_slices(batch.column(text_at)):
                yield batch.slice(first, len(texts)).filter(pa.array(model.scores(texts) >= CUT_SCORE))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str) -> Column:
    """True for the quarter of documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for the ``documents`` table, learned from ``labels`` outside the held-out quarter."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels").where(~held_out("doc_id")))
    return score_quality(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"))
