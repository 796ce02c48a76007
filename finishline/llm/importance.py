"""Drawing documents that resemble a target: importance resampling over hashed word features.

A feature is a run of consecutive words; its bucket is its CRC-32 modulo the
number of buckets. A bucket that the target has more often than the corpus
gains, and a document weighs the sum of its features' gains. Adding Gumbel
noise to the weights and taking the highest draws documents without
replacement, each with a chance that grows with its weight. The noise comes
from the id, so a draw can be repeated.

CRC-32 is linear: what a byte adds to it depends only on the byte and on how
many bytes follow. With these parts in a table, the checksums of all features
of many texts are one look-up a byte and one XOR over each feature's bytes,
corrected by a constant for its length. Features longer than the table are
folded block by block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.frames import checkpoint, numbered
from finishline.llm.texts import LOWER, NO_LETTER_OR_DIGIT, Words, text_bytes, text_slices

POLYNOMIAL = 0xEDB88320
#: Bytes that the position table covers; longer features are folded in blocks of this size.
REACH = 64


def _position_table() -> np.ndarray:
    """``[d, b]``: what byte ``b`` adds to a CRC-32 when ``d`` bytes follow it."""
    row = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        row = (row >> 1) ^ np.where(row & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    table = [row]
    for _ in range(REACH - 1):
        table.append((table[-1] >> 8) ^ row[table[-1] & 255])
    return np.stack(table)


TABLE = _position_table()
#: The CRC-32 of so many zero bytes.
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def _xor_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The parts of all bytes of each span, of 1 to ``REACH`` bytes, XORed."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    after = np.repeat(firsts + sizes - 1, sizes) - np.arange(firsts[-1] + sizes[-1])
    return np.bitwise_xor.reduceat(TABLE[after, data[np.repeat(ends - 1, sizes) - after]], firsts)


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of at least one byte."""
    sizes = ends - starts
    blocks = (sizes - 1) // REACH
    crcs = _xor_spans(data, starts, ends - blocks * REACH)
    for k in range(1, int(blocks.max(initial=0)) + 1):
        more = np.flatnonzero(blocks >= k)
        state, to = crcs[more], ends[more] - (blocks[more] - k) * REACH
        for i in range(4):  # what is there moves on by a block
            crcs[more] = (crcs[more] if i else 0) ^ TABLE[REACH - 1 - i, (state >> np.uint32(8 * i)) & 255]
        crcs[more] ^= _xor_spans(data, to - REACH, to)
    constants = LENGTHS[np.minimum(sizes, REACH)]
    for n in np.unique(sizes[blocks > 0]):
        constants[sizes == n] = zlib.crc32(bytes(int(n)))
    return crcs ^ constants


def text_features(texts: pa.Array, most_words: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each run length: every feature's bucket, its text, and how many words the texts have."""
    data, offsets = text_bytes(texts)
    words = Words(data, offsets, NO_LETTER_OR_DIGIT)
    n_words = np.diff(words.bounds)
    sizes = words.ends - words.starts + 1  # with one space behind each word
    ends = np.cumsum(sizes)
    line = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
    letters = np.ones(len(line), bool)
    letters[ends - 1] = False
    line[letters] = LOWER[data[~NO_LETTER_OR_DIGIT[data]]]
    text, last = np.repeat(np.arange(len(texts)), n_words), np.repeat(words.bounds[1:], n_words)
    for n in range(1, most_words + 1):
        first = np.flatnonzero(np.arange(len(ends)) + n <= last)
        crcs = span_crcs(line, ends[first] - sizes[first], ends[first + n - 1] - 1)
        yield (crcs % np.uint32(buckets)).astype(np.int64), text[first], n_words


def _counted(most_words: int, buckets: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                for bucket, _, _ in text_features(part.column(0), most_words, buckets):
                    found += np.bincount(bucket, minlength=buckets)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["bucket", "n"])

    return count


def bucket_counts(texts: DataFrame, most_words: int, buckets: int) -> np.ndarray:
    """How many features of the one text column fall in each bucket. Each task counts first; the driver gets a number a bucket."""
    found = np.zeros(buckets, np.int64)
    tasks = texts.mapInArrow(_counted(most_words, buckets), "bucket long, n long")
    for row in tasks.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        found[row.bucket] = row.n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to every count."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum()) + size, float(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighed(gains: np.ndarray, most_words: int) -> Callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                n_features, weight, n_words = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64), None
                for bucket, text, n_words in text_features(part.column(1), most_words, len(gains)):
                    n_features += np.bincount(text, minlength=len(part))
                    np.add.at(weight, text, gains[bucket])
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (n_words, n_features, weight))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def gumbel_noise(id_column: Column, seed: str) -> Column:
    """Thousandths of a Gumbel variate, fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most_words: int = 1,
             buckets: int = 10_000, seed: str = "2024", id_column: str = "doc_id", text_column: str = "text",
             target_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, the likelier the more they resemble ``target``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight and noise) and ``rank``, from 1 for the
    highest score; null if not drawn. Equal scores go by the smaller id.
    Words are runs of letters, digits and characters beyond ASCII; only A-Z
    are lower-cased. A null or empty text has no features and weighs 0.
    Repeated rows are documents of their own. Without a target every
    document is judged against an even distribution.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    gains = bucket_gains(bucket_counts(rows.select("text"), most_words, buckets),
                         bucket_counts(target.select(target_column), most_words, buckets))
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, n_features long, weight long"
    weighed = rows.mapInArrow(_weighed(gains, most_words), schema)
    scored = checkpoint(weighed.select("*", (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score")))
    long_enough = F.col("n_words") >= least_words
    able = scored.where(long_enough)
    drawn = percent * able.count() // 100
    ranked = numbered(able, "rank", F.desc("score"), F.asc("doc_id"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~long_enough).withColumn("rank", F.lit(None).cast("bigint")))
