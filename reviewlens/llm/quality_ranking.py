"""Document quality from pairwise preferences (Bradley-Terry).

Each text is described by a few measures of its style: letter case, symbols,
line and word lengths, repetition. Labelled documents form preference pairs,
one good and one bad text each; logistic loss on the differences of their
measures learns the weights, so that the score of a pair says which text is
preferred. The cut between accepted and rejected is a quantile of the
scores: the share of bad texts among the labelled ones.

Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from reviewlens.llm.frames import map_batches
from reviewlens.llm.words import Words, text_slices

# Labelled documents used to fit the model; its size does not depend on the corpus.
TRAINING_DOCUMENTS = 30_000
# Opponents drawn for each training document.
OPPONENTS = 6
MEASURES = 18


def _byte_classes() -> np.ndarray:
    """Which of the counted classes each byte value belongs to, one column per class."""
    groups = [
        bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58)), b"!", b"|", b"#$%&*@^~+=<>{}[]\\_`", b".,;:?'\"()-/", b"\n",
        bytes(range(0x80, 0xC0)), b" ",
    ]
    table = np.zeros((256, len(groups)))
    for k, group in enumerate(groups):
        table[list(group), k] = 1
    return table


_CLASSES = _byte_classes()


def text_measures(batch: pa.RecordBatch, column: str = "text") -> np.ndarray:
    """Style measures of each text, one row per document; an empty text has zeros throughout."""
    out = []
    for part, data, offsets in text_slices(batch, column):
        words = Words(data, offsets)
        hashes = words.hashes()
        lengths = words.ends - words.starts
        for k in range(part.num_rows):
            row = np.zeros(MEASURES)
            first, last = words.first[k], words.first[k + 1]
            n = last - first
            if n:
                size = offsets[k + 1] - offsets[k]
                counts = np.bincount(data[offsets[k] : offsets[k + 1]], minlength=256) @ _CLASSES
                upper, lower, digits, shouts, bars, symbols, stops, lines, accents, blanks = counts
                own, length = hashes[first:last], lengths[first:last]
                repeats = np.count_nonzero(own[1:] == own[:-1])
                pairs = own[1:] * np.uint64(3) + own[:-1]
                row[:] = (
                    upper / max(1, upper + lower), digits / size, np.log1p(100 * shouts / n), np.log1p(100 * bars / n), np.log1p(100 * symbols / n),
                    stops / n, np.log1p(100 * lines / n), accents / size, blanks / size, length.mean() / 10, np.log1p(length.max()) / 5,
                    np.log1p(n) / 10, repeats / n, len(np.unique(own)) / n, len(np.unique(pairs)) / max(1, n - 1), np.log1p(100 * repeats / n),
                    np.log1p(100 * digits / n), 1.0 if n < 5 else 0.0,
                )
            out.append(row)
    return np.array(out).reshape(-1, MEASURES)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised measures; a text at ``cut`` scores one half."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, measures: np.ndarray) -> np.ndarray:
        return np.clip((measures - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher means more likely a good text."""
        return 1 / (1 + np.exp(-np.clip(self.raw(measures) - self.cut, -30, 30)))


def fit_preferences(measures: np.ndarray, good: np.ndarray, penalty: float = 1.0, seed: int = 7) -> QualityModel:
    """Fit the weights on random pairs of a good and a bad text.

    With no text of either kind, every text scores one half.
    """
    mean, scale = (measures.mean(axis=0), measures.std(axis=0) + 1e-6) if len(measures) else (np.zeros(MEASURES), np.ones(MEASURES))
    weights = np.zeros(MEASURES)
    if not good.any() or good.all():
        return QualityModel(mean, scale, weights, 0.0)
    x = np.clip((measures - mean) / scale, -8, 8)
    draw = np.random.default_rng(seed)
    winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
    n = OPPONENTS * len(good)
    difference = x[draw.choice(winners, n)] - x[draw.choice(losers, n)]
    for _ in range(25):  # Newton steps on a convex loss
        p = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        gradient = difference.T @ p - penalty * weights
        curvature = (difference * (p * (1 - p))[:, None]).T @ difference + penalty * np.eye(MEASURES)
        step = np.linalg.solve(curvature, gradient)
        weights = weights + step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    scores = np.sort(x @ weights)
    rejected = len(losers)
    return QualityModel(mean, scale, weights, float(scores[rejected - 1] + scores[rejected]) / 2)


def train_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", good: str = "quality", max_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit a model on documents labelled 1 (good) or 0 (bad).

    Uses at most ``max_documents`` labels, chosen by a hash of the id. Null
    ids and labels are left out; a document labelled twice counts twice.
    """
    chosen = (
        labels.select(F.col(id_column).alias("_id"), F.col(good).cast("int").alias("_good"))
        .where(F.col("_id").isNotNull() & F.col("_good").isin(0, 1))
        .orderBy(F.xxhash64("_id"), "_id", "_good")
        .limit(max_documents)
    )
    texts = docs.select(F.col(id_column).alias("_id"), "text").join(F.broadcast(chosen), "_id").select("text", "_good")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(text_measures(batch).tolist(), type=pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("_good").cast(pa.float64()), rows], names=["good", "measures"])

    schema = StructType([StructField("good", DoubleType()), StructField("measures", ArrayType(DoubleType()))])
    table = texts.transform(map_batches, measure, schema).toPandas().sort_values(["good", "measures"], key=lambda c: c.map(lambda v: tuple(v) if hasattr(v, "__len__") else v))
    measures = np.array(table["measures"].tolist(), dtype=float).reshape(-1, MEASURES)
    return fit_preferences(measures, table["good"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel, into: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with the score of their ``text`` in the new column ``into``.

    Null and empty texts get the score of a text without any words.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(text_measures(batch)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, into])

    return docs.transform(map_batches, score, StructType([*docs.schema.fields, StructField(into, DoubleType())]))
