"""Finding the passages of given items in a corpus, with a positional inverted index.

The corpus is indexed in blocks of a few MB of text. A block's row lists its
terms and, for each term, the places where it stands: the postings. The index
is written once and can be searched for any items.

Every run of so many words of an item is looked for in every block. Its terms
are taken from the rarest in the block to the most common: the places of the
first, less its offset in the run, are where the run may start, and each
further term leaves only those starts at which it stands at its own offset.
A run with a term that the block lacks costs no more than looking it up. With
some slack, each term may also stand a little off its place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.frames import checkpoint
from finishline.llm.texts import LOWER, NO_LETTER_OR_DIGIT, Hasher, Words, text_bytes, text_slices

#: Empty places between two documents of a block: more than any slack bridges.
APART = 16
MOST_SLACK = 7
#: Blocks of one file. Spark reads up to thousands of rows of a file at once, and a block is a row of some MB.
FILE_BLOCKS = 8
#: Items are sent to the blocks in parts of at most so much text.
ITEM_BYTES = 256 << 10
#: Starts that are looked at in one go.
STARTS = 1 << 20


def _as_row(values) -> pa.Array:
    """One row that holds all values as a list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, A-Z lower-cased, and where each text's words begin; one more entry is the end."""
    data, offsets = text_bytes(texts)
    words = Words(data, offsets, NO_LETTER_OR_DIGIT)
    return Hasher(LOWER[data])(words.starts, words.ends).view(np.int64), words.bounds


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, 1):
            hashes, bounds = _hashed_words(part.column(1))
            n_words = np.diff(bounds)
            places = (np.arange(len(hashes)) + APART * np.repeat(np.arange(len(part)), n_words)).astype(np.int32)
            order = np.argsort(hashes, kind="stable")
            terms, firsts = np.unique(hashes[order], return_index=True)
            columns = (part.column(0), n_words.astype(np.int32), terms, np.append(firsts, len(order)).astype(np.int32), places[order])
            yield pa.RecordBatch.from_arrays([_as_row(x) for x in columns], ["ids", "n_words", "terms", "bounds", "places"])


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The index, one row a block: ``ids`` and ``n_words`` of its documents, its ``terms``, and their ``places``.

    The places of term ``i`` are entries ``bounds[i]`` to ``bounds[i + 1]``.
    Words are runs of letters, digits and characters beyond ASCII, A-Z as
    a-z; terms are 64-bit hashes of them. A null text has no words. Nothing
    is shuffled. A text longer than a block is a block of its own.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = (f"ids array<{dict(rows.dtypes)['doc_id']}>, n_words array<int>, terms array<bigint>, "
              "bounds array<int>, places array<int>")
    return checkpoint(rows.mapInArrow(_index, schema).select(F.monotonically_increasing_id().alias("block"), "*"), maxRecordsPerFile=FILE_BLOCKS)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, 1, ITEM_BYTES):
            hashes, bounds = _hashed_words(part.column(1))
            columns = (part.column(0), hashes, bounds.astype(np.int32))
            yield pa.RecordBatch.from_arrays([_as_row(x) for x in columns], ["items", "item_terms", "item_bounds"])


class Runs:
    """The runs of ``length`` words of some items, each a row of numbers of terms; a shorter item is one run."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, length: int):
        self.terms, numbers = np.unique(hashes, return_inverse=True)
        sizes = np.diff(bounds)
        self.groups = []
        for n in np.unique(np.minimum(sizes, length)):
            if n:
                item = np.flatnonzero(sizes >= n if n == length else sizes == n)
                count = sizes[item] - n + 1
                of = np.repeat(item, count)
                firsts = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + bounds[of]
                self.groups.append((numbers[firsts[:, None] + np.arange(n)], of))


class Block:
    """The postings of one block, ready to be intersected."""

    def __init__(self, terms: np.ndarray, bounds: np.ndarray, places: np.ndarray):
        self.terms, self.bounds, self.places = terms, bounds, places
        self.width = int(places.max(initial=0)) + 2 * APART
        self.keys = np.repeat(np.arange(len(terms)) * self.width, np.diff(bounds)) + places + APART

    def stands(self, term: np.ndarray, place: np.ndarray, slack: int) -> np.ndarray:
        """Whether each term stands within ``slack`` of the place."""
        sought = term * self.width + np.clip(place, -slack - 1, self.width - 2 * APART + slack + 1) + APART
        at = np.minimum(np.searchsorted(self.keys, sought - slack), len(self.keys) - 1)
        return np.abs(self.keys[at] - sought) <= slack

    def find(self, runs: Runs, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """Items, starts, whether the match is exact, and the length of the run, for every match."""
        if not len(self.terms):
            return
        known = np.minimum(np.searchsorted(self.terms, runs.terms), len(self.terms) - 1)
        counts = np.where(self.terms[known] == runs.terms, np.diff(self.bounds)[known], 0)
        for run, item in runs.groups:
            often = counts[run]
            able = np.flatnonzero(often.min(axis=1))
            order = np.argsort(often[able], axis=1, kind="stable")
            cuts = np.flatnonzero(np.diff(np.cumsum(often[able, order[:, 0]]) // STARTS)) + 1
            for part, ranks in zip(np.split(able, cuts), np.split(order, cuts)):
                yield *self._intersect(known[run[part]], ranks, item[part], slack), run.shape[1]

    def _intersect(self, term: np.ndarray, order: np.ndarray, item: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.arange(len(term))
        first = term[rows, order[:, 0]]
        count = np.diff(self.bounds)[first]
        row = np.repeat(rows, count)
        start = self.places[np.repeat(self.bounds[first] - np.cumsum(count) + count, count) + np.arange(len(row))] - order[row, 0]
        exact = np.ones(len(row), bool)
        if slack:  # the rarest term may be off its place too
            shifts = np.arange(-slack, slack + 1)
            exact = np.tile(shifts == 0, len(row))
            row, start = np.repeat(row, len(shifts)), (start[:, None] + shifts).ravel()
        for k in range(1, order.shape[1]):
            offset = order[row, k]
            if slack:
                exact &= self.stands(term[row, offset], start + offset, 0)
            near = self.stands(term[row, offset], start + offset, slack)
            row, start, exact = row[near], start[near], exact[near]
        return item[row], start, exact


def _joined(item: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the same item that overlap or touch, as one."""
    order = np.lexsort((start, item))
    item, start, end = item[order], start[order], end[order]
    if not len(item):
        return item, start, end
    far = int(end.max()) + 1
    reach = np.maximum.accumulate(end + item * far) - item * far  # the furthest end of the item so far
    new = np.flatnonzero(np.concatenate(([True], (item[1:] != item[:-1]) | (start[1:] > reach[:-1]))))
    return item[new], start[new], reach[np.append(new[1:], len(item)) - 1]


def _search(length: int, slack: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, runs = None, None
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lists = {name: row[name].values.to_numpy() for name in ("n_words", "terms", "bounds", "places", "item_terms", "item_bounds")}
                if seen != row["part"]:
                    seen, runs = row["part"], Runs(lists["item_terms"], lists["item_bounds"].astype(np.int64), length)
                block = Block(lists["terms"], lists["bounds"].astype(np.int64), lists["places"].astype(np.int64))
                found = [(item, start, start + n, exact) for item, start, exact, n in block.find(runs, slack)]
                item, start, end, exact = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, bool)]
                n_words = lists["n_words"].astype(np.int64)
                firsts = np.cumsum(n_words + APART) - n_words - APART
                for kept in (True, False) if slack else (True,):
                    of, begin, to = _joined(*(x[exact == kept] for x in (item, start, end)))
                    at = np.searchsorted(firsts, begin + MOST_SLACK, "right") - 1
                    begin, to = np.maximum(begin - firsts[at], 0), np.minimum(to - firsts[at], n_words[at])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), row["block"].as_py())), pa.array(at.astype(np.int32)), row["items"].values.take(pa.array(of)),
                         pa.array(begin.astype(np.int32)), pa.array(to.astype(np.int32)), pa.array(np.full(len(at), kept))],
                        ["block", "at", "item_id", "start", "end", "exact"])

    return search


def find_passages(index: DataFrame, items: DataFrame, length: int = 10, slack: int = 0, id_column: str = "item_id",
                  text_column: str = "text") -> DataFrame:
    """Where runs of ``length`` consecutive words of the items stand in the indexed documents.

    Returns ``block`` and ``at`` (the document's number in its block),
    ``item_id``, and the words ``start`` to ``end`` that adjoining matches
    cover. With ``slack`` (at most 7) there are also matches with ``exact``
    false: every word of the run is there, up to so many places off. An item of fewer
    words is one run; one without words is never found. Each part of the
    items meets each block once.
    """
    if not 0 <= slack <= MOST_SLACK:
        raise ValueError(f"slack must be 0 to {MOST_SLACK}")
    rows = items.select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text"))
    kind = dict(rows.dtypes)["item_id"]
    parts = rows.mapInArrow(_parts, f"items array<{kind}>, item_terms array<bigint>, item_bounds array<int>")
    parts = checkpoint(parts.select(F.monotonically_increasing_id().alias("part"), "*"))
    both = index.select("block", "n_words", "terms", "bounds", "places").crossJoin(parts)
    return both.mapInArrow(_search(length, slack), f"block bigint, at int, item_id {kind}, start int, end int, exact boolean")


def _covered(spans: Column) -> Column:
    """How many words the spans cover together."""
    step = lambda done, s: F.struct((done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["to"]))).alias("n"),
                                    F.greatest(s["end"], done["to"]).alias("to"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), step, lambda done: done["n"])


def find_contamination(documents: DataFrame, items: DataFrame, length: int = 10, slack: int = 0, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """How much of each document stands in the items.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside a run of an item), ``items`` (ids of the items with such runs, as
    strings, sorted), ``near_items`` (those with runs that only nearly match)
    and ``spans`` (of words, by item). A null or empty text has no words and
    no hits. Items with the same id are one; a null id is named ``null``.
    """
    index = build_index(documents, id_column, text_column)
    spans = find_passages(index, items, length, slack, item_column, item_text_column)
    spans = spans.withColumn("item_id", F.coalesce(F.col("item_id").cast("string"), F.lit("null")))
    exact = F.struct("start", "end", "item_id")
    found = spans.groupBy("block", "at").agg(
        F.collect_list(F.when(F.col("exact"), exact)).alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set(F.when(~F.col("exact"), F.col("item_id")))).alias("near"))
    rows = index.select("block", F.posexplode(F.arrays_zip("ids", "n_words")).alias("at", "document"))
    none = F.array().cast("array<string>")
    return rows.join(found, ["block", "at"], "left").select(
        F.col("document.ids").alias("doc_id"), F.col("document.n_words").cast("bigint").alias("n_words"),
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("near", "items"), none).alias("near_items"), "spans")
