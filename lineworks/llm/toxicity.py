"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., Ad Click Prediction, KDD 2013): every
coordinate has its own learning rate, and the L1 penalty leaves most weights at zero. What remains
is a short list of (feature, weight) that travels with the scoring function.

Training uses a bounded sample of the labelled rows in one task; scoring reads all texts without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.hashing import SubstringHash, blocks, mix
from lineworks.llm.workers import send_library

FEATURES = 1 << 22
TRAINING_ROWS = 12_000
THRESHOLD = 0.7
STEM_BYTES = 5


def text_features(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct hashed features of each text: words, word stems, pairs of neighbouring words and
    pairs with one word between. Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as lower case."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    solid = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], solid, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hashes = SubstringHash(data)
    words, stems = hashes(starts, ends), hashes(starts, np.minimum(ends, starts + STEM_BYTES))
    kinds = [(1, words, 0), (2, stems, 0), (3, mix(words[:-1]) + words[1:], 1), (4, mix(words[:-2]) + words[2:], 2)]
    kinds = [((mix(h + np.uint64(kind)) % np.uint64(FEATURES)).astype(np.int64), reach) for kind, h, reach in kinds]
    text_ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])).tolist()
    return [np.unique(np.concatenate([h[a : max(a, b - reach)] for h, reach in kinds])) for a, b in zip([0, *text_ends], text_ends)]


@dataclass
class Model:
    """Sparse weights; a feature without one counts nothing."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, features: np.ndarray) -> float:
        if not hasattr(self, "_dense"):
            self._dense = np.zeros(FEATURES, np.float32)
            self._dense[self.features] = self.weights
        return float(1 / (1 + np.exp(-np.clip(self.bias + self._dense[features].sum(), -30, 30))))

    def scores(self, texts: list[bytes]) -> list[float]:
        return [self.probability(f) for f in text_features(texts)]


def train(examples: list[tuple[np.ndarray, int]], epochs: int = 5, alpha: float = 1.0, beta: float = 1.0, l1: float = 32.0, l2: float = 0.1, rare_weight: float = 4.0) -> Model:
    """FTRL-proximal over the examples in the given order. The bias is a coordinate without L1 penalty.

    Examples with label 1 count ``rare_weight`` times, as they are few."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    penalty = np.full(FEATURES + 1, l1)
    penalty[-1] = 0

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(0, np.abs(z[at]) - penalty[at])
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for features, label in examples:
            at = np.append(features, FEATURES)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            gradient *= rare_weight if label else 1.0
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    all_weights = weights(np.arange(FEATURES + 1))
    used = np.flatnonzero(all_weights[:-1])
    return Model(used, all_weights[used].astype(np.float32), float(all_weights[-1]))


def validated_f1(examples: list[tuple[np.ndarray, int]], folds: int = 4, **settings: float) -> float:
    """How well models trained with ``settings`` find the toxic examples they have not seen: F1 at the
    threshold over all examples, each scored by the model of the other folds. Use it to choose penalties
    without touching held-out documents. 0 if no toxic example is found."""
    hits = alarms = 0
    for fold in range(folds):
        model = train([e for i, e in enumerate(examples) if i % folds != fold], **settings)
        for features, label in examples[fold::folds]:
            if model.probability(features) >= THRESHOLD:
                alarms += 1
                hits += label
    return 2 * hits / max(1, alarms + sum(label for _, label in examples))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = TRAINING_ROWS) -> Model:
    """A model of at most ``rows`` labelled documents, those whose identifiers hash lowest. Null labels are left out.
    Without any labelled document every score is 0.5."""
    send_library(docs.sparkSession)
    sample = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
    sample = sample.orderBy(F.xxhash64(id_col), id_col).limit(rows)
    # The sample's size is bounded by ``rows``.
    chosen = docs.select(id_col, text_col).join(F.broadcast(sample), id_col).select(F.xxhash64(id_col).alias("h"), F.col(text_col).alias("text"), "label")

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for block, texts in blocks(batches, 1):
            examples += zip(text_features(texts), block.column(2).to_pylist())
        model = train(examples)
        yield pa.record_batch([pa.array([model.features]), pa.array([model.weights]), pa.array([model.bias])], names=["features", "weights", "bias"])

    row = chosen.repartition(1).sortWithinPartitions("h", "text").mapInArrow(learn, "features array<long>, weights array<float>, bias double").first()
    if row is None:
        return Model(np.empty(0, np.int64), np.empty(0, np.float32), 0.0)
    return Model(np.array(row["features"], np.int64), np.array(row["weights"], np.float32), row["bias"])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the identifier, ``score`` (0 to 1, higher: more likely toxic) and
    ``predicted`` (1 from 0.7 up). Null and empty texts get the score of a text without features."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in blocks(batches, 1):
            yield pa.record_batch([block.column(0), pa.array(model.scores(texts), pa.float64())], names=["id", "score"])

    send_library(docs.sparkSession)
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = kept.mapInArrow(run, f"id {kept.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document of ``base``. A third of the documents, chosen by identifier, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    model = fit(docs, labels.filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
