"""Byte-level BPE: texts to token ids and back, with a two-tier look-up.

A text is split into pre-tokens. The first tier resolves every pre-token
that is itself a token: a minimal perfect hash sends each token of the
vocabulary to a slot of its own, so one array access and one comparison
decide. The second tier merges the rest: a heap holds the ranks of
neighbouring pairs over a linked list of bytes, and the lowest rank, then the
leftmost pair, is merged first.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.llm.texts import Hasher, mix, text_bytes, text_slices
from finishline.llm.tokens import SPLIT, parse_ranks, vocabulary_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Pre-tokens whose ids a task keeps; it starts anew beyond them.
REMEMBERED = 800_000
#: Texts of ASCII, Latin letters and common punctuation alone are split by an equal pattern for the faster ``re``.
PLAIN = re.compile("[\t\n\r -~À-ÖØ-öø-ɏ–—‘’“”…€]*+")
PLAIN_SPLIT = re.compile(r""" ?[A-Za-zÀ-ÖØ-öø-ɏ]++|'(?:s|t|re|ve|m|ll|d)| ?[0-9]++| ?[^\sA-Za-z0-9À-ÖØ-öø-ɏ]++|\s+(?!\S)|\s+""")


def hash_all(values: list[bytes]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(values, pa.binary()))
    return Hasher(data)(offsets[:-1], offsets[1:])


@dataclass
class PerfectHash:
    """Sends each of n keys to a slot of its own in 0..n-1; other keys go to any slot.

    Keys are put in buckets by their hash. From the fullest bucket on, each
    gets the first seed that sends its keys to free slots. A bucket of one
    key names its slot directly, as ``-1 - slot``.
    """

    seeds: np.ndarray
    slots: int

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        n = len(hashes)
        seeds, free = np.zeros(n // 3 + 1, np.int64), np.ones(n, bool)
        bucket = (hashes % np.uint64(len(seeds))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        groups.sort(key=len, reverse=True)
        tries = np.arange(64, dtype=np.uint64)
        for at, keys in enumerate(groups):
            if len(keys) == 1:
                rest = np.array([k[0] for k in groups[at:]])
                seeds[bucket[rest]] = -1 - np.flatnonzero(free)
                break
            first = 0
            while True:
                slots = np.sort(cls._slot(hashes[keys][None, :], (tries + np.uint64(first))[:, None], n), axis=1)
                fits = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if fits.any():
                    best = int(np.argmax(fits))
                    seeds[bucket[keys[0]]], free[slots[best]] = first + best, False
                    break
                first += len(tries)
        return cls(seeds, n)

    @staticmethod
    def _slot(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
        return (mix(hashes ^ mix(seeds + np.uint64(1))) % np.uint64(n)).astype(np.int64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self.seeds[(hashes % np.uint64(len(self.seeds))).astype(np.int64)]
        return np.where(seeds < 0, -1 - seeds, self._slot(hashes, np.maximum(seeds, 0).astype(np.uint64), self.slots))


class Codec:
    """A vocabulary with its perfect hash. ``ranks`` must hold all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.bytes = ranks, {i: token for token, i in ranks.items()}
        tokens = list(ranks)
        hashes = hash_all(tokens)
        self.find = PerfectHash.build(hashes)
        self.slot_token: list[bytes] = [b""] * len(tokens)
        for slot, token in zip(self.find(hashes).tolist(), tokens):
            self.slot_token[slot] = token
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token, by merging neighbours in order of rank."""
        rank_of, n = self.ranks.get, len(piece)
        ends, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = ends[i]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two has been merged since
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                after = ends[end]
                if (rank := rank_of(piece[i:after])) is not None:
                    heappush(heap, (rank, i, after))
            if i and (rank := rank_of(piece[before[i]:end])) is not None:
                heappush(heap, (rank, before[i], end))
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i:ends[i]]])
            i = ends[i]
        return out

    def learn(self, pieces: set[str]) -> None:
        """Keep the ids of each pre-token, as packed 32-bit numbers."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(pieces)
        if new:
            raw = [p.encode() for p in new]
            for piece, key, slot in zip(new, raw, self.find(hash_all(raw)).tolist()):
                ids = [self.ranks[key]] if self.slot_token[slot] == key else self.merge(key)
                self.known[piece] = array("i", ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        pieces = [(PLAIN_SPLIT if PLAIN.fullmatch(x) else self.split).findall(x) if x else [] for x in texts]
        self.learn(set().union(*pieces))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


@lru_cache(2)
def codec(content: bytes) -> Codec:
    """Of a vocabulary file; made once in each worker process."""
    return Codec(parse_ranks(content))


def encode_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 vocabulary_folder: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """One row per input row: ``doc_id`` and the ``ids`` of its whole text; empty for a null or empty text.

    Special tokens' strings are ordinary text.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    content = documents.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary, vocabulary_folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(content.value)
        for batch in batches:
            for part in text_slices(batch, 1):
                ids = own.encode(part.column(1).to_pylist())
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(ids))], ["doc_id", "ids"])

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>")


def decode_ids(encoded: DataFrame, ids_column: str = "ids", vocabulary_folder: str | None = None,
               vocabulary: str = VOCABULARY) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the bytes that their ids stand for; null ids give no bytes."""
    content = encoded.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary, vocabulary_folder))
    rows = encoded.select("doc_id", F.col(ids_column).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column(1).fill_null([])
                flat, offsets = ids.flatten().to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
                offsets = offsets - offsets[0]
                decoded = [own.decode(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch([*part.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>, decoded binary")
