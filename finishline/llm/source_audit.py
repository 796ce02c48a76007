"""How the sources of a language differ in the words they use.

Counting goes through the texts once. A task counts the terms of its
documents in memory, by language and source; when too many have gathered it
hands them on as a run sorted by term, and starts anew. Spark merges the runs
by a hash of the term into frequencies: one row a term, with its count in
each source.

Sources are compared by the smoothed shares of their terms. Most terms are
missing in most sources and have the same small share there, so the
difference of two sources starts from what it would be without any term.
Going through the frequencies then adds a correction for each term of one
source, and another for each term that both have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finishline.llm.frames import checkpoint
from finishline.llm.texts import LOWER, NO_LETTER, Hasher, Words, text_bytes, text_slices

#: Counts that a task holds in memory before it hands them on.
RUN_COUNTS = 1 << 20
#: Shares are in billionths.
SCALE = 10 ** 9


def _summed(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Rows with equal keys as one, their values added."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    if not len(order):
        return keys, values
    new = np.flatnonzero(np.concatenate(([True], np.any([k[1:] != k[:-1] for k in keys], axis=0))))
    return [k[new] for k in keys], [np.add.reduceat(v[order], new) for v in values]


class TermCounts:
    """Counts of terms by group, gathered from many texts."""

    def __init__(self):
        self.groups: dict[tuple[str, str], int] = {}
        self.clear()

    def clear(self) -> None:
        self.terms: dict[int, bytes] = {}
        self.parts: list[tuple[list[np.ndarray], list[np.ndarray]]] = []
        self.size = 0

    def add(self, part: pa.RecordBatch) -> None:
        """Count the words of ``part(lang, source, text)``."""
        data, offsets = text_bytes(part.column(2))
        data = LOWER[data]
        words = Words(data, offsets, NO_LETTER)
        text = np.repeat(np.arange(len(part)), np.diff(words.bounds))
        hashes = Hasher(data)(words.starts, words.ends)
        group = np.array([self.groups.setdefault(key, len(self.groups)) for key in zip(part.column(0).to_pylist(), part.column(1).to_pylist())], np.int64)
        terms, firsts, numbers = np.unique(hashes, return_index=True, return_inverse=True)
        for term, word in zip(terms.tolist(), firsts.tolist()):
            if term not in self.terms:
                self.terms[term] = data[words.starts[word]:words.ends[word]].tobytes()
        (text, numbers), (n,) = _summed([text, numbers], [np.ones(len(text), np.int64)])
        self.parts.append(_summed([group[text], terms[numbers]], [n, np.ones(len(n), np.int64)]))
        self.size += len(self.parts[-1][0][0])

    def merge(self) -> None:
        keys, values = ([np.concatenate(x) for x in zip(*side)] for side in zip(*self.parts))
        self.parts = [_summed(keys, values)]
        self.size = len(self.parts[0][0][0])

    def run(self) -> pa.RecordBatch:
        """All counts so far, sorted by term."""
        self.merge()
        (group, term), (n, documents) = self.parts[0]
        langs, sources = (pa.array([key[i] for key in self.groups], pa.string()) for i in (0, 1))
        words = pa.array([self.terms[t] for t in term.tolist()], pa.binary()).cast(pa.string())
        found = pa.RecordBatch.from_arrays([langs.take(pa.array(group)), sources.take(pa.array(group)), words, pa.array(n), pa.array(documents)],
                                           ["lang", "source", "term", "n", "documents"])
        return found.sort_by([("term", "ascending")])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = TermCounts()
    for batch in batches:
        for part in text_slices(batch, 2):
            counts.add(part)
            if counts.size > RUN_COUNTS:
                counts.merge()
                if counts.size > RUN_COUNTS // 2:
                    yield counts.run()
                    counts.clear()
    if counts.parts:
        yield counts.run()


def term_frequencies(documents: DataFrame, least_documents: int) -> DataFrame:
    """Terms in at least so many documents of their language: ``lang``, ``term``, ``counts`` of ``(source, n)``, and ``n`` in all.

    ``documents`` has ``lang``, ``source`` and ``text`` without nulls.
    """
    runs = documents.select("lang", "source", "text").mapInArrow(_runs, "lang string, source string, term string, n long, documents long")
    merged = (runs.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
              .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    return checkpoint(merged.where(F.col("documents") >= least_documents).drop("documents"))


def _share(n: Column, total: Column) -> Column:
    """1 + floor(``SCALE`` * n / total), exactly."""
    scaled = n.cast("decimal(27,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", scaled, total.cast("decimal(20,0)"))


def _shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same for arrays: three digits at a time, so that no product leaves 64 bits."""
    share, rest = np.zeros(len(n), np.int64), n
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return share + 1


def _corrections(totals: dict[str, dict[str, int]], smoothing: int) -> Callable:
    """Adds up, for pairs of sources of a language, what terms change in their difference. ``totals``: each source's sum of smoothed counts."""

    def flush(lang: str, rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        names = list(totals[lang])
        total = np.array(list(totals[lang].values()), np.int64)
        term, source, n = (np.concatenate(x) for x in zip(*rows))
        share, missing = _shares(n + smoothing, total[source]), _shares(np.full(len(total), smoothing), total)
        keys, values = [], []
        order = np.lexsort((share, source))
        bounds = np.searchsorted(source[order], np.arange(len(names) + 1))
        for a in np.flatnonzero(np.diff(bounds)):  # terms of a, as if no other source had them
            own = share[order[bounds[a]:bounds[a + 1]]]
            sums = np.concatenate(([0], np.cumsum(own)))
            below = np.searchsorted(own, missing)
            apart = missing * below - sums[below] + sums[-1] - sums[below] - missing * (len(own) - below)
            b = np.arange(len(names))
            keys.append(np.minimum(a, b) * len(names) + np.maximum(a, b))
            values.append(apart - len(own) * np.abs(missing[a] - missing))
        order = np.lexsort((source, term))
        term, source, share = term[order], source[order], share[order]
        low = missing[source]
        for k in range(1, len(names)):  # terms that both have
            left = np.flatnonzero(term[k:] == term[:-k])
            if not len(left):
                break
            right = left + k
            keys.append(source[left] * len(names) + source[right])
            values.append(np.abs(share[left] - share[right]) - np.abs(share[left] - low[right])
                          - np.abs(low[left] - share[right]) + np.abs(low[left] - low[right]))
        (key,), (value,) = _summed([np.concatenate(keys)], [np.concatenate(values)])
        a, b = key // len(names), key % len(names)
        names = pa.array(names, pa.string())
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value)],
                                          ["lang", "a", "b", "value"])

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {lang: {source: i for i, source in enumerate(sources)} for lang, sources in totals.items()}
        held: dict[str, list] = {}
        size = terms = 0
        for batch in batches:
            for lang, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                source = np.array([numbers[lang][s] for s in counts.values.field("source").to_pylist()], np.int64)
                held.setdefault(lang, []).append((np.full(len(source), terms), source, counts.values.field("n").to_numpy()))
                size, terms = size + len(source), terms + 1
            if size > RUN_COUNTS:
                yield from (flush(*x) for x in held.items())
                held, size = {}, 0
        yield from (flush(*x) for x in held.items())

    return correct


def audit_sources(documents: DataFrame, least_documents: int = 30, smoothing: int = 5, most_terms: int = 50, text_column: str = "text",
                  lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """For each source of each language, how far it is from the others, and which terms it has more of than the language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    With part ``pair``, item is another source and value the sum of the
    differences in the terms' shares, in billionths; all sources are listed,
    from the furthest. With part ``term``, item is one of the ``most_terms``
    terms whose share is furthest above the language's, and value by how much.
    Ties go by item. Terms are runs of letters and characters beyond ASCII,
    A-Z as a-z, in at least ``least_documents`` documents of the language;
    ``smoothing`` is added to every count. Nulls count as empty: a document
    without text only makes its source known. Repeated rows count each time.

    The driver holds one number for each source of a language. The result
    has a row for each pair of them, so they are few against it.
    """
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in
                              (("lang", lang_column), ("source", source_column), ("text", text_column))])
    terms = term_frequencies(rows, least_documents)
    counts = terms.select("lang", "term", F.col("n").alias("all_n"), F.explode("counts").alias("c")).select("lang", "term", "all_n", "c.*")
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("all_n"))
    smoothed = lambda n: (F.coalesce(n, F.lit(0)) + smoothing * F.coalesce("terms", F.lit(0))).cast("bigint")
    sources = checkpoint(rows.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
                         .join(kept, "lang", "left").select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"),
                                                            smoothed(F.col("n")).alias("total"), smoothed(F.col("all_n")).alias("all_total")))
    totals: dict[str, dict[str, int]] = {}
    for row in sources.toLocalIterator():
        totals.setdefault(row.lang, {})[row.source] = row.total
    corrections = terms.select("lang", "counts").mapInArrow(_corrections(totals, smoothing), "lang string, a string, b string, value long")
    corrections = checkpoint(corrections.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = corrections.unionByName(corrections.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    missing = F.when(F.col("terms") > 0, _share(F.lit(smoothing), F.col("total"))).otherwise(F.lit(0))
    known = sources.select("lang", F.col("source").alias("a"), "terms", missing.alias("low_a"))
    others = sources.select("lang", F.col("source").alias("b"), missing.alias("low_b"))
    pairs = known.join(others, "lang").where("a <> b").join(both, ["lang", "a", "b"], "left").select(
        "lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"),
        (F.col("terms") * F.abs(F.col("low_a") - F.col("low_b")) + F.coalesce("value", F.lit(0))).cast("bigint").alias("value"))
    above = (_share(F.col("n") + smoothing, F.col("total")) - _share(F.col("all_n") + smoothing, F.col("all_total"))).alias("value")
    more = counts.join(sources.drop("terms"), ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(more.where("value > 0")).where(F.col("rank") <= most_terms))
