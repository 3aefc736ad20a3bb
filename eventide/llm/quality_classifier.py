"""Quality classifier learnt from positive and unlabelled documents.

Trusted documents are positives, all other web text is unlabelled, a mixture
of both classes. The classifier minimises the non-negative unbiased risk: the
risk on unlabelled text minus what positives hidden in it contribute, which
is held at zero or above. The share of positives in web text, which that
needs, is estimated first.

Features describe a text's shape: classes of characters, word and line
lengths, repetition, and hashed word endings and marks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text_arrays import BYTE_VALUES, pieces, word_hashes, words
from eventide.plans.tables import table

#: At most so many positives and as many unlabelled documents are learnt from.
MAX_ROWS = 10_000
SHAPES = 256
THRESHOLD = 0.7


class Settings(NamedTuple):
    """``decay`` of the weights, ``contrast_decay`` of those that estimate the
    prior, and ``discount``, by which bad text raises that estimate.
    The defaults are the best that ``cross_validated`` found with its own
    ``max_rows``, on labelled documents outside the held-out quarter."""

    decay: float = 0.003
    contrast_decay: float = 0.03
    discount: float = 0.95


_CLASSES = np.full(256, 7)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,;:'\"-()?!", b"#*$%&|<>@=+_/\\{}[]~^`")):
    _CLASSES[list(_bytes)] = _kind


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row a text: 8 shares of character classes, 10 of words, and SHAPES
    shares of hashed word shapes. A text without words has zeros there."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    kind, text = _CLASSES[data], np.repeat(np.arange(n), np.diff(offsets))
    classes = np.bincount(text * 8 + kind, minlength=8 * n).reshape(n, 8) / size[:, None]
    starts, ends, first = words(data, offsets)
    count = np.maximum(np.diff(first), 1)
    of = np.repeat(np.arange(n), np.diff(first))
    hashes = word_hashes(data, starts, ends)
    length = ends - starts
    share = lambda flags: np.bincount(of, flags, minlength=n) / count
    before = np.r_[np.zeros(1, np.uint64), hashes[:-1]]
    order = np.lexsort((hashes, of))
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
    k_first, k_last = kind[starts], kind[ends - 1]
    alone = length == 1
    rows = [share(length) / 10, share(length > 12), share(alone), share(k_first == 1), share(k_last == 1), share(k_last == 6), share((k_first == 6) & alone), share(hashes == before), share(again) / np.log2(count + 2), np.log1p(np.diff(first)) / 10]
    # a word's shape: the classes of its first and last characters and the last character itself
    shape = (BYTE_VALUES[data[ends - 1]] + (k_first * 8 + np.minimum(length, 3)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)
    shapes = np.bincount(of * SHAPES + shape.astype(np.int64) % SHAPES, minlength=n * SHAPES).reshape(n, SHAPES) / count[:, None]
    return np.hstack([classes, np.stack(rows, axis=1), shapes]).astype(np.float32)


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1].astype(x.dtype) + weights[-1], -30, 30)))


def _fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, decay: float, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Logistic weights by Adam. prior None: plain positive against unlabelled."""
    weights = np.zeros(positive.shape[1] + 1)
    m, v = weights.copy(), weights.copy()
    slope = lambda x, residual: np.append(x.T @ residual.astype(x.dtype), residual.sum()) / len(x)
    for step in range(1, steps + 1):
        p, u = _probability(positive, weights), _probability(unlabelled, weights)
        if prior is None:
            gradient = slope(positive, p - 1) + slope(unlabelled, u)
        else:
            hidden = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
            negative = slope(unlabelled, u) - prior * slope(positive, p)
            # a negative risk below zero is overfitting: step back on that part alone
            gradient = prior * slope(positive, p - 1) + negative if hidden >= 0 else -negative
        gradient[:-1] += decay * weights[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        weights -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return weights


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, discount: float) -> float:
    """Share of positives among the unlabelled, from scores that tell the two
    sets apart: where only positives score, the ratio of the sets' shares is that
    of positives. Bad text among them raises it, which ``discount`` takes back."""
    cuts = np.quantile(positive, np.linspace(0.05, 0.5, 19))
    return float(np.clip(discount * np.median([(unlabelled >= c).mean() / (positive >= c).mean() for c in cuts]), 0.05, 0.98))


class QualityModel:
    """Weights and scaling; ``prior`` is the estimated share of positives."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, settings: Settings = Settings()):
        """Rows of ``features``. With fewer than two of either every text scores one half."""
        self.weights, self.prior = None, 0.5
        if len(positive) < 2 or len(unlabelled) < 2:
            return
        both = np.vstack([positive, unlabelled])
        self.mean, self.scale = both.mean(axis=0), both.std(axis=0) + 1e-3
        p, u = self._scaled(positive), self._scaled(unlabelled)
        halves = []
        for h in (0, 1):  # scores of rows that the contrast has not seen
            contrast = _fit(p[h::2], u[h::2], None, settings.contrast_decay)
            halves.append(estimate_prior(_probability(p[1 - h :: 2], contrast), _probability(u[1 - h :: 2], contrast), settings.discount))
        self.prior = float(np.mean(halves))
        self.weights = _fit(p, u, self.prior, settings.decay)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -5, 5).astype(np.float32)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), 0.5) if self.weights is None else _probability(self._scaled(x), self.weights)


def _sample(docs: DataFrame, groups: list[DataFrame], max_rows: int) -> list[np.ndarray]:
    """``features`` of at most ``max_rows`` documents of each group of doc_ids: those with the lowest hash of their id."""
    chosen = [ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).withColumn("part", F.lit(k)) for k, ids in enumerate(groups)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in pieces(batch, "text"):
                columns = [batch.column("part")[first:end], batch.column("place")[first:end], pa.array([row.tobytes() for row in features(data, offsets)], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "place", "x"])

    rows = docs.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.unionAll, chosen)), "doc_id").select("part", F.xxhash64("doc_id").alias("place"), "text").mapInArrow(run, "part int, place long, x binary").toArrow()
    if not len(rows):
        return [np.zeros((0, 1), np.float32)] * len(groups)
    x = np.frombuffer(b"".join(rows.column("x").to_pylist()), np.float32).reshape(len(rows), -1)
    part = rows.column("part").to_numpy()
    order = np.lexsort((rows.column("place").to_numpy(), part))  # the same whatever task ends first, and free of patterns in the ids
    return [x[order[part[order] == k]] for k in range(len(groups))]


def train(docs: DataFrame, trusted: DataFrame, max_rows: int = MAX_ROWS, settings: Settings = Settings()) -> QualityModel:
    """docs: doc_id, text, the unlabelled web text; trusted: doc_id of
    positives. Of each at most ``max_rows`` documents are used."""
    return QualityModel(*_sample(docs, [trusted.select("doc_id").distinct(), docs], max_rows), settings)


def cross_validated(docs: DataFrame, labels: DataFrame, choices: list[Settings], folds: int = 4, max_rows: int = MAX_ROWS) -> list[tuple[float, Settings]]:
    """(accuracy, settings), best first. labels: doc_id, quality, of documents that may be learnt from.

    Each fold's labelled documents are judged at THRESHOLD by a model whose
    positives are those of the other folds. Labels of bad documents serve only to judge."""
    known = labels.dropDuplicates(["doc_id"])
    good, bad, web = _sample(docs, [known.where("quality = 1"), known.where("quality = 0"), docs], max_rows)
    results = []
    for settings in choices:
        right = 0
        for fold in range(folds):
            inside = np.arange(len(good)) % folds == fold
            model = QualityModel(good[~inside], web, settings)
            right += (model.score(good[inside]) >= THRESHOLD).sum() + (model.score(bad[fold::folds]) < THRESHOLD).sum()
        results.append((float(right / max(len(good) + len(bad), 1)), settings))
    return sorted(results, key=lambda result: -result[0])


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, score from 0 to 1, predicted. Null and empty texts are scored like any other."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in pieces(batch, "text"):
                score = sent.value.score(features(data, offsets)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end].cast(pa.int64()), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def held_out(doc_id):
    """A quarter of the ids, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labels outside the held-out quarter."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    trusted = labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id")))
    return score_documents(docs, train(docs, trusted)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
