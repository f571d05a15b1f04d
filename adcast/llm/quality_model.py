"""Text quality classifier: a linear hinge-loss model on n-gram indicators scaled by naive Bayes ratios.

The indicators are word n-grams (hashed) and n-grams of character classes, which
carry over to words never seen.  Each is scaled by the log of how much likelier
it is in good texts than in bad ones; dual coordinate descent then fits the
weights.  Margins become probabilities by a logistic curve.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import map_texts, table, text_bytes

WORD_SLOTS = 1 << 18
#: The model learns from at most this many labelled texts of each class, picked by a hash of doc_id.
ROWS_PER_CLASS = 4000
KEEP_SCORE = 0.3
_SHAPE_GRAM = 4
#: Classes of bytes for shapes; letters beyond ASCII count as lower case.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:", b"'\"()-", b"!?", b"|", b"#*$%&<>@^~=+_/\\[]{}`"]
_SHAPES = len(_CLASSES) + 1
_CLASS_OF = np.zeros(256, dtype=np.int64)
for _k, _members in enumerate(_CLASSES, 1):
    _CLASS_OF[list(_members)] = _k
SLOTS = WORD_SLOTS + sum(_SHAPES ** n for n in range(1, _SHAPE_GRAM + 1)) + 2


def indicators(text: bytes) -> np.ndarray:
    """Sorted indices of the n-grams that ``text`` has; the last index is set for every text."""
    seen = np.zeros(SLOTS, dtype=bool)
    seen[-1] = True
    words = np.array([crc32(w) for w in text.split()], dtype=np.uint64)
    seen[words % WORD_SLOTS] = True
    seen[(words[:-1] * np.uint64(0x9E3779B1) + words[1:]) % np.uint64(WORD_SLOTS)] = True
    seen[-2] = 4 * np.count_nonzero(words[:-1] == words[1:]) > len(words)  # the same word again and again
    shape = _CLASS_OF[np.frombuffer(text, dtype=np.uint8)]
    if len(shape):
        shape = shape[np.concatenate(([True], shape[1:] != shape[:-1]))]
    first, codes = WORD_SLOTS, np.zeros(len(shape) + 1, dtype=np.int64)
    for n in range(1, _SHAPE_GRAM + 1):
        codes = codes[:-1] * _SHAPES + shape[n - 1:]
        seen[first + codes] = True
        first += _SHAPES ** n
        if len(codes) < 2:
            break
    return np.flatnonzero(seen)


@dataclass
class QualityModel:
    """``weights`` by n-gram index; a text's score is a logistic curve over its scaled sum of them."""

    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(len(found)))

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators(text)) + self.shift, -30, 30))))


def _hinge_weights(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float, epochs: int) -> np.ndarray:
    """Dual coordinate descent for the L2-regularised hinge loss; a row's values are ``scale`` over its length's root."""
    weights, alpha, sign = np.zeros(SLOTS), np.zeros(len(rows)), np.where(good, 1.0, -1.0)
    values = [scale[r] / np.sqrt(len(r)) for r in rows]
    norms = np.array([v @ v for v in values]) + 1e-12
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            slope = sign[k] * (weights[rows[k]] @ values[k]) - 1
            new = min(max(alpha[k] - slope / norms[k], 0.0), cost)
            if new != alpha[k]:
                weights[rows[k]] += (new - alpha[k]) * sign[k] * values[k]
                alpha[k] = new
    return weights * scale


def _logistic(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits ``good`` best, by Newton steps with a little regularisation."""
    x, at = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        gradient = x.T @ (weight * (p - good)) + 1e-3 * at
        at -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], good: np.ndarray, good_share: float, cost: float = 1.0, epochs: int = 12) -> QualityModel:
    """Fit on texts given by their ``indicators``; a fifth of them sets the logistic curve.

    ``good_share`` is the share of good texts to expect.  With one class only,
    every text gets that share as its score.
    """
    if good.all() or not good.any():
        share = min(max(good_share, 1e-3), 1 - 1e-3)
        return QualityModel(np.zeros(SLOTS), 0.0, float(np.log(share / (1 - share))))
    learn = np.arange(len(rows)) % 5 > 0
    if len(set(good[learn])) < 2 or len(set(good[~learn])) < 2:
        learn[:] = True
    counts = np.ones((2, SLOTS))
    for k in np.flatnonzero(learn):
        counts[int(good[k])][rows[k]] += 1
    share = counts / (np.bincount(good[learn].astype(int), minlength=2)[:, None] + 2)
    scale = np.log(share[1] / share[0])
    scale[-1] = 1.0
    kept = [rows[k] for k in np.flatnonzero(learn)]
    model = QualityModel(_hinge_weights(kept, good[learn], scale, cost, epochs), 1.0, 0.0)
    held = np.flatnonzero(~learn) if not learn.all() else np.arange(len(rows))
    weight = np.where(good[held], good_share / good[held].mean(), (1 - good_share) / (1 - good[held].mean()))
    model.slope, model.shift = _logistic(np.array([model.margin(rows[k]) for k in held]), good[held], weight)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: the CRC-32 of its id as text is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Learn ``labels.quality`` (0 or 1) from at most ``rows_per_class`` labelled texts of each class."""
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
             .filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    share = known.agg(F.avg("quality")).first()[0]
    picked = [known.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
              for q in (0, 1)]
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
             .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id"))

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [indicators(t).astype(np.int32).tobytes() for t in text_bytes(batch["text"])]
            return pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(found, pa.binary())],
                                              ["doc_id", "quality", "found"])
        return work
    got = sorted(map(tuple, map_texts(texts, "doc_id long, quality int, found binary", make).collect()),
                 key=lambda r: (crc32(str(r[0]).encode()[::-1]), r))
    return fit([np.frombuffer(r[2], dtype=np.int32) for r in got], np.array([r[1] for r in got], dtype=bool), share or 0.5)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3) for every row.

    Null and empty texts are scored like any other.
    """
    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores = [model.score(t) for t in text_bytes(batch["text"])]
            return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])
        return work
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (map_texts(texts, "doc_id long, score double", make)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = table(spark, tables, "documents")
    return score_quality(docs, learn_quality(docs, table(spark, tables, "labels")))


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that the model doesn't reject, unchanged."""
    def keep(batches):
        for batch in batches:
            kept = [model.score(t) >= KEEP_SCORE for t in text_bytes(batch["_judged"])]
            yield batch.filter(pa.array(kept, pa.bool_())).select(batch.schema.names[:-1])
    return docs.withColumn("_judged", F.col("text").cast("string")).mapInArrow(keep, docs.schema)
