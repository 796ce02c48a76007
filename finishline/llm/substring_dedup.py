"""Removing long byte strings that a corpus has more than once, by anchors and hashes.

A suffix array of the whole corpus would need a sort of every position.
Instead each text is cut at *anchors*: every string of the sought length
holds one, the least of its short grams by hash, and equal strings have
theirs at the same place. So

1. count the anchors' grams over all texts; a string whose anchor gram is
   found once is found once itself, and most text ends here;
2. bring the surroundings of the other anchors together by gram. Their
   strings are a bucket, which is refined by sorting on a hash of ever more of
   their bytes, until it covers the sought length. Strings alone in a bucket
   leave at once;
3. all strings with the same anchor start close together, so the first and
   the last repeated one of each anchor give the bytes to remove.

Grams found very often skip step 2: their strings are counted by hash with
ordinary aggregates, so that no task needs a whole large bucket. Strings are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.llm.frames import checkpoint
from finishline.llm.texts import Hasher, mix, run_lengths, text_bytes, text_slices

#: A gram found more often is not brought together in one task.
MOST_TOGETHER = 20_000
#: Bytes of surroundings refined at a time.
TOGETHER_BYTES = 4 << 20


class Anchors:
    """For all strings of ``length`` bytes in some texts: their anchors, and the starts that share each anchor.

    Anchor ``i`` belongs to the strings that start at ``first[i]`` to ``last[i]``.
    """

    def __init__(self, texts: pa.Array, length: int):
        self.data, self.offsets = text_bytes(texts)
        self.hasher, gram = Hasher(self.data), length // 4
        n, width = len(self.data), length - gram + 1
        self.gram = self.first = self.last = self.row = np.zeros(0, np.int64)
        if n < length:
            return
        at = np.arange(n - gram + 1)
        value = self.hasher(at, at + gram)
        # Hash above, place below: the least is the leftmost of the least grams.
        key = (value & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        blocks = np.full(-(-len(key) // width) * width, ~np.uint64(0))
        blocks[:len(key)] = key
        blocks = blocks.reshape(-1, width)
        to_right = np.minimum.accumulate(blocks, axis=1).ravel()
        to_left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = n - length + 1
        least = np.minimum(to_left[:starts], to_right[width - 1:width - 1 + starts])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = np.zeros(starts, np.int8)  # strings within one text
        sizes = np.diff(self.offsets)
        ends = np.zeros(n + 1, np.int8)
        np.add.at(ends, self.offsets[:-1][sizes >= length], 1)
        np.add.at(ends, self.offsets[1:][sizes >= length] - length + 1, -1)
        whole = np.cumsum(ends, dtype=np.int8)[:starts] > 0
        places = np.flatnonzero(whole)
        if not len(places):
            return
        anchor = anchor[places]
        new = np.concatenate(([True], anchor[1:] != anchor[:-1]))
        self.first, self.last = places[new], places[np.append(np.flatnonzero(new)[1:], len(places)) - 1]
        self.gram = value[anchor[new]].view(np.int64)
        self.row = np.searchsorted(self.offsets, self.first, "right") - 1
        self.place = anchor[new]


def repeated(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` have an equal one among them."""
    hasher, width = Hasher(data), length // 4
    alive = np.arange(len(starts))
    bucket = hasher(starts, starts + width)
    while True:
        order = np.argsort(bucket)
        equal = bucket[order[1:]] == bucket[order[:-1]]
        shared = np.zeros(len(bucket), bool)
        shared[order[1:]] |= equal
        shared[order[:-1]] |= equal
        alive, bucket = alive[shared], bucket[shared]
        if width >= length or not len(alive):
            break
        step = min(width, length - width)
        at = starts[alive] + width
        bucket = mix(bucket + mix(hasher(at, at + step)))
        width += step
    out = np.zeros(len(starts), bool)
    out[alive] = True
    return out


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def _count_grams(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                a = Anchors(part.column(1), length)
                rows = part.column(0).to_numpy(zero_copy_only=False)
                order = np.lexsort((a.gram, a.row))
                gram, row = a.gram[order], a.row[order]
                new = np.flatnonzero(np.concatenate(([True], (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])))) if len(gram) else order
                yield pa.record_batch([gram[new], rows[row[new]], np.diff(np.append(new, len(gram)))], ["gram", "text_key", "found"])
    return run


def _chosen(part: pa.RecordBatch, length: int) -> tuple[Anchors, np.ndarray]:
    """The anchors of the texts in column 1 whose grams are in the lists of column 2."""
    a, grams = Anchors(part.column(1), length), part.column(2)
    row = np.repeat(np.arange(part.num_rows), np.diff(grams.offsets.to_numpy()))
    wanted = mix(grams.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + mix(row.astype(np.uint64)))
    return a, np.flatnonzero(np.isin(mix(a.gram.view(np.uint64) + mix(a.row.astype(np.uint64))), wanted)) if len(a.gram) else a.row


def _surroundings(length: int):
    """The strings of each chosen anchor, once for equal ones; the others have ``size`` but no bytes, as they are repeated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                a, at = _chosen(part, length)
                if not len(at):
                    continue
                first, size = a.first[at], a.last[at] - a.first[at] + length
                same = mix(a.hasher(first, first + size) + (a.place[at] - first).astype(np.uint64))
                _, one, group, often = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
                sent = np.zeros(len(at), bool)
                sent[one] = True
                sizes = np.where(sent, size, 0)
                content = a.data[_ranges(first[sent], size[sent])]
                offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(content)])
                rows = part.column(0).to_numpy(zero_copy_only=False)
                yield pa.record_batch([a.gram[at], rows[a.row[at]], first - a.offsets[a.row[at]], size, often[group] > 1, text],
                                      ["gram", "text_key", "first", "size", "known", "content"])
    return run


def _refine(length: int):
    """From surroundings sorted by gram: the bytes that repeated strings cover."""
    def spans(table: pa.Table) -> pa.RecordBatch:
        known = np.flatnonzero(table["known"].to_numpy())
        data, offsets = text_bytes(table["content"].combine_chunks())
        counts = np.maximum(np.diff(offsets) - length + 1, 0)
        starts = _ranges(offsets[:-1], counts)
        owner = np.repeat(np.arange(len(counts)), counts)
        found = np.flatnonzero(repeated(data, starts, length))
        owner, starts = owner[found], starts[found]
        new, lengths = run_lengths(owner)
        end = new + lengths - 1
        own = owner[new]
        key, first, size = (table[c].to_numpy() for c in ("text_key", "first", "size"))
        return pa.record_batch([np.concatenate((key[own], key[known])),
                                np.concatenate((first[own] + starts[new] - offsets[own], first[known])),
                                np.concatenate((first[own] + starts[end] - offsets[own] + length, first[known] + size[known]))],
                               ["text_key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                waiting.append(part)
                size += part.column(5).nbytes
                gram = part.column(0).to_numpy(zero_copy_only=False)
                if size > TOGETHER_BYTES:
                    table = pa.Table.from_batches(waiting)
                    whole = int(np.searchsorted(table["gram"].to_numpy(), gram[-1]))  # the last gram may go on
                    if whole:
                        yield spans(table.slice(0, whole))
                        waiting = table.slice(whole).combine_chunks().to_batches()
                        size = sum(x.column(5).nbytes for x in waiting)
        if waiting:
            yield spans(pa.Table.from_batches(waiting))
    return run


def _strings(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, 1 << 18):
                a, at = _chosen(part, length)
                counts = a.last[at] - a.first[at] + 1
                starts, owner = _ranges(a.first[at], counts), np.repeat(at, counts)
                rows = part.column(0).to_numpy(zero_copy_only=False)
                yield pa.record_batch([a.hasher(starts, starts + length).view(np.int64), rows[a.row[owner]],
                                       a.first[owner] - a.offsets[a.row[owner]], starts - a.offsets[a.row[owner]]],
                                      ["string", "text_key", "first", "start"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text outside its spans, and the maximal removed runs."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for part in text_slices(batch, 1):
            kept, removed, n_bytes = [], [], []
            for text, spans in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()):
                text, runs, pieces, at = text or b"", [], [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"start": start, "end": end})
                for r in runs:
                    pieces.append(text[at:r["start"]])
                    at = r["end"]
                kept.append(b"".join([*pieces, text[at:]]))
                removed.append(runs)
                n_bytes.append(len(text))
            yield pa.record_batch([part.column(0), pa.array(n_bytes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_strings(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of the UTF-8 text,
    ``removed`` (maximal runs, as ``(start, end)`` in bytes, the end
    exclusive) and ``kept``, the other bytes; they may be no valid UTF-8
    where a run ends within a character. Strings lie within one text and are
    judged on the texts as given; overlapping ones and those in the same
    text count. A null text is an empty one. ``length`` must be divisible by 4.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                             F.xxhash64(id_column, text_column).alias("text_key"))
    grams = checkpoint(texts.select("text_key", "text").mapInArrow(_count_grams(length), "gram bigint, text_key bigint, found bigint"))
    often = checkpoint(grams.groupBy("gram").agg(F.sum("found").alias("n")).where("n > 1"))
    own = grams.join(often, "gram").groupBy("text_key")
    span = "text_key bigint, start bigint, end bigint"

    def chosen(condition: str) -> DataFrame:
        return texts.join(own.agg(F.collect_set(F.expr(f"case when {condition} then gram end")).alias("grams")), "text_key").where(
            "size(grams) > 0").select("text_key", "text", "grams", "doc_id")  # all columns, so that texts are shuffled once for both joins

    spans = chosen(f"n <= {MOST_TOGETHER}").mapInArrow(
        _surroundings(length), "gram bigint, text_key bigint, first bigint, size bigint, known boolean, content binary")
    spans = spans.repartition("gram").sortWithinPartitions("gram").mapInArrow(_refine(length), span)
    if often.where(F.col("n") > MOST_TOGETHER).head(1):
        strings = chosen(f"n > {MOST_TOGETHER}").mapInArrow(_strings(length), "string bigint, text_key bigint, first bigint, start bigint")
        twice = strings.groupBy("string").count().where("count > 1")
        spans = spans.unionByName(strings.join(twice, "string").groupBy("text_key", "first").agg(
            F.min("start").alias("start"), (F.max("start") + length).alias("end")).select("text_key", "start", "end"))
    spans = spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "text_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")
