"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

A text is the average of the embeddings of its subwords: runs of 2 to 4 bytes
of its letters, word ends included, hashed to a fixed number of rows. A
softmax over languages follows. Both are trained together by stochastic
gradient descent on a bounded sample of labelled texts. A quarter of the
sample is kept out to calibrate: a temperature makes scores match how often
predictions are right, and predictions that score below nearly all correct
ones are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.llm.texts import LOWER, mix, text_bytes, text_slices

ROWS = 8192
SUBWORDS = (2, 3, 4)
#: Texts to train on, over all languages; each also gives a short piece, so that short texts are learned too.
MOST_TEXTS = 2000
UNKNOWN = "und"

_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def subword_shares(texts: pa.Array) -> np.ndarray:
    """For each text, the share of each subword row among its subwords; zeros without letters."""
    data, offsets = text_bytes(texts)
    data = _LETTERS[data].astype(np.uint64)
    starts = np.repeat(np.arange(len(texts)), np.diff(offsets))
    counts = np.zeros(len(texts) * ROWS)
    code = data
    for size in range(2, max(SUBWORDS) + 1):
        code = (code[:-1] << np.uint64(8)) | data[size - 1:]
        if size in SUBWORDS:
            inside = (starts[size - 1:] == starts[:len(code)]) & (data[:len(code)] + data[size - 1:] != 64)
            row = (mix(code[inside] + np.uint64(size << 40)) % np.uint64(ROWS)).astype(np.int64)
            counts += np.bincount(starts[:len(code)][inside] * ROWS + row, minlength=len(counts))
    counts = counts.reshape(len(texts), ROWS)
    return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``weights`` are the embeddings times the softmax's weights, one column a language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    reject_below: float

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return _softmax(shares @ self.weights + self.bias)


def train(shares: np.ndarray, labels: list[str], dimensions: int = 16, epochs: int = 40, rate: float = 40.0,
          seed: int = 1) -> LanguageModel:
    """Fit the model by stochastic gradient descent; the same input gives the same model."""
    languages = sorted(set(labels))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((ROWS, len(languages)), np.float32), np.zeros(len(languages)), 0.0)
    truth = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    held = rng.random(len(truth)) < 0.25
    for k in range(len(languages)):  # a rare language is learned rather than held out
        if held[truth == k].all():
            held[truth == k] = False
    embeddings = rng.normal(0, 0.1, (ROWS, dimensions)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    balance = (len(truth) / len(languages) / np.bincount(truth)).astype(np.float32)
    own = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(own), max(1, len(own) // 64)):
            x = shares[batch]
            middle = x @ embeddings
            error = _softmax(middle @ softmax + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error *= np.minimum(balance[truth[batch]], 10)[:, None] / len(batch)
            back = error @ softmax.T
            softmax -= 0.05 * step * (middle.T @ error)
            bias -= 0.002 * step * error.sum(axis=0)
            embeddings -= step * (x.T @ back)
    weights = embeddings @ softmax
    test = held if held.any() else ~held
    logits = shares[test] @ weights + bias
    loss = {t: -np.log(_softmax(logits * t)[np.arange(test.sum()), truth[test]] + 1e-9).mean() for t in 2.0 ** np.arange(-4, 5, 0.5)}
    heat = min(loss, key=loss.get)
    right = _softmax(logits * heat).max(axis=1)[logits.argmax(axis=1) == truth[test]]
    return LanguageModel(languages, weights * np.float32(heat), bias * heat, float(np.quantile(right, 0.005)) if len(right) else 0.0)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subword shares of each labelled text, and of a piece of it of about 60 bytes, without the zeros."""
    for batch in batches:
        for part in text_slices(batch):
            for language, text in zip(part.column(1).to_pylist(), part.column(0).to_pylist()):
                words = text.split()
                middle = len(words) // 2
                shares = subword_shares(pa.array([text, " ".join(words[middle:middle + 10])], pa.string()))
                places = [np.flatnonzero(x).astype(np.int32) for x in shares]
                yield pa.record_batch([[language] * 2, [p.tobytes() for p in places], [x[p].tobytes() for x, p in zip(shares, places)]],
                                      ["language", "places", "shares"])


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", most_texts: int = MOST_TEXTS) -> LanguageModel:
    """Train on at most about ``most_texts`` of the labelled texts, evenly over the languages.

    Which texts are taken depends on their content alone. Equal ones count
    once and are taken once, so that copies neither swell nor shrink the
    sample. Every language is learned: the model has a column for each, and
    at least about 20 texts of each are taken where there are as many. Rows
    without a language or a letter are left out.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    rows = rows.where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    different = rows.groupBy("language").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    sizes = {r.language: r.texts for r in different.collect()}
    if not sizes:
        return LanguageModel([], np.zeros((ROWS, 0), np.float32), np.zeros(0), 0.0)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max(20, most_texts / len(sizes)) / n))])
    chance = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 52)) / (1 << 52)
    chosen = rows.where(chance < share[F.col("language")]).dropDuplicates(["text", "language"])
    sample = sorted(zip(*chosen.mapInArrow(_features, "language string, places binary, shares binary").toArrow().to_pydict().values()))
    shares = np.zeros((len(sample), ROWS), np.float32)
    for row, (_, places, values) in zip(shares, sample):
        row[np.frombuffer(places, np.int32)] = np.frombuffer(values, np.float32)
    return train(shares, [language for language, _, _ in sample])


def identify(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    The whole text counts. ``lang_pred`` is ``und`` with score 0, and
    rejected, where the text is null or has no letter or the model no
    language.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                            F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    known = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for big in text_slices(batch, 1):
                for at in range(0, big.num_rows, 256):
                    part = big.slice(at, 256)
                    letters = part.column(2).to_numpy(zero_copy_only=False) & bool(model.languages)
                    best, score = np.full(len(letters), len(known) - 1), np.zeros(len(letters))
                    if letters.any():
                        scores = model.scores(subword_shares(part.column(1)))
                        best, score = np.where(letters, scores.argmax(axis=1), best), np.where(letters, scores.max(axis=1), 0)
                    yield pa.record_batch([part.column(0), pa.array(known[best], pa.string()), pa.array(score.astype(float)),
                                           pa.array((score < model.reject_below) | ~letters)], ["doc_id", "lang_pred", "score", "rejected"])

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double, rejected boolean")
