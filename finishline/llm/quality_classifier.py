"""Text quality by a regularised quadratic discriminant over document statistics.

Each text is a few shares (of symbols, upper case, repeated words and so on)
and sizes, transformed so that they spread evenly. Each class is a normal
distribution whose covariance is shrunk towards the common one. A score is
the difference of the two log densities, from Mahalanobis distances by each
class's Cholesky factor, turned into a probability by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.llm.statistics import count
from finishline.llm.texts import text_slices

#: Labelled texts to fit on.
MOST_TEXTS = 20_000


def features(texts: pa.Array) -> np.ndarray:
    """Transformed statistics, one row a text; a null text is an empty one."""
    n = count(texts)
    words, chars = np.maximum(n["n_words"], 1), np.maximum(n["word_chars"], 1)
    share = lambda part, whole: np.arcsin(np.sqrt(np.clip(part / (whole + 20), 0, 1)))  # a short text shows little
    return np.column_stack([
        np.log1p(n["n_words"]), np.log(chars / words), share(n["n_symbols"], chars), share(n["n_upper"], n["n_letters"]),
        share(n["n_same_words"], words), share(n["n_words"] - n["n_distinct_words"], words), share(n["n_dup_lines"], n["n_lines"]),
        share(n["n_repeat_words"], words), share(n["n_digits"], chars), share(n["n_marks"], chars)])


@dataclass
class QualityModel:
    means: np.ndarray
    #: Inverse Cholesky factors of the two covariances, and the logarithms of their determinants.
    factors: np.ndarray
    log_volume: np.ndarray
    slope: float
    offset: float

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 minus that of class 0, held within bounds that keep scores apart from 0 and 1."""
        density = [-0.5 * ((((x - m) @ f.T) ** 2).sum(axis=1) + v) for m, f, v in zip(self.means, self.factors, self.log_volume)]
        return np.clip(density[1] - density[0], -50, 50)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.difference(x) + self.offset)))


def train(x: np.ndarray, label: np.ndarray, shrinkage: float = 0.3, ridge: float = 0.02) -> QualityModel:
    """Fit both classes, then the logistic curve. With a single class every score is that class's."""
    d = x.shape[1]
    if len(np.unique(label)) < 2:
        certain = 5.0 if len(label) and label[0] == 1 else -5.0 if len(label) else 0.0
        return QualityModel(np.zeros((2, d)), np.stack([np.eye(d)] * 2), np.zeros(2), 0.0, certain)
    means = np.stack([x[label == k].mean(axis=0) for k in (0, 1)])
    scatter = [(x[label == k] - means[k]).T @ (x[label == k] - means[k]) for k in (0, 1)]
    common = sum(scatter) / len(x)
    common += ridge * np.diag(np.diag(common) + 1e-3)
    chol = [np.linalg.cholesky((1 - shrinkage) * s / max((label == k).sum(), 1) + shrinkage * common) for k, s in enumerate(scatter)]
    model = QualityModel(means, np.stack([np.linalg.inv(c) for c in chol]), np.array([2 * np.log(np.diag(c)).sum() for c in chol]), 1.0, 0.0)
    z, curve = np.column_stack([model.difference(x), np.ones(len(x))]), np.array([0.1, 0.0])
    for _ in range(50):  # Newton's method, with a little pull towards zero
        p = 1 / (1 + np.exp(-z @ curve))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(2), z.T @ (label - p) - 0.1 * curve)
        curve = curve + np.clip(step, -1, 1)
    model.slope, model.offset = max(float(curve[0]), 1e-3), float(curve[1])
    return model


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "quality", most_texts: int = MOST_TEXTS) -> QualityModel:
    """Train on at most about ``most_texts`` different texts, chosen by their hash; label 1 is good, 0 bad, null is left out.

    Equal texts with the same label are taken once, so that copies can't swell the sample.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    share = min(1.0, most_texts / max(1, rows.count()))
    chance = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1 << 52)) / (1 << 52)
    rows = rows.where(chance < share).dropDuplicates(["text", "label"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                x = features(part.column(0))
                yield pa.record_batch([part.column(1), pa.array(list(x), pa.list_(pa.float64()))], ["label", "x"])

    sample = rows.mapInArrow(run, "label int, x array<double>").toPandas()
    x = np.stack(sample.x) if len(sample) else np.zeros((0, features(pa.array([""])).shape[1]))
    order = np.lexsort(x.T)
    return train(x[order], sample.label.to_numpy()[order])


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``score`` (0 to 1, higher is better) of its whole text; null counts as empty."""
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                yield pa.record_batch([part.column(0), pa.array(model.scores(features(part.column(1))))], ["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, score double")


def keep_good(documents: DataFrame, model: QualityModel, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows, all columns as they are, whose texts score ``least`` or more."""
    column = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column):
                yield part.filter(pa.array(model.scores(features(part.column(column))) >= least))

    return documents.mapInArrow(run, documents.schema)
