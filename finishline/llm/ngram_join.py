"""Exact similarity join of texts on word n-grams, by parity sketches.

Each text is the set of its distinct word n-grams. A *parity sketch* gives
every possible n-gram one bit and flips it for each n-gram of the set; two
sketches then differ in exactly the n-grams that one set has and the other
lacks, so the number of differing pieces of the sketch never exceeds that
symmetric difference. Two linked sets of at most ``U`` n-grams differ in at
most ``d = 2 U (1 - t) / (1 + t)`` of them. With ``d + s`` pieces at least
``s`` pieces agree. So each set can do without some of its pieces, fewer than
``s`` in all, chosen by the same order everywhere: linked texts still meet on
one. Left out are first the sparsest, then those that most texts have, as
passages that many texts quote would tie most of a corpus together. A piece is
stored as one 64-bit number, made from the XOR of its n-grams' hashes.

Texts are joined within bands of size, as linked sets have similar sizes.
Texts that meet on a piece are only candidates: they are put in candidate
groups (connected components), in which every pair is compared exactly. A
large group is cut in blocks and each pair of blocks is a task of its own,
so no task ever needs a whole group. Texts with the same set are one node
throughout, so copies cost no comparisons.

N-grams are compared by 64-bit hashes, sets by a 64-bit hash and their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from finishline.llm.components import connected_components
from finishline.llm.frames import checkpoint, fresh_names
from finishline.llm.texts import LOWER, Hasher, Words, mix, shingle_hashes, text_bytes, text_slices

#: N-grams of one block of a candidate group; a task compares two blocks.
BLOCK_NGRAMS = 1_000_000
#: Nodes that a task remembers in order not to send the pieces of copies again.
REMEMBERED = 500_000
#: Ids of texts in candidate groups are hashed to so many slots. All slots are a few MB, whatever the input, so they
#: can be broadcast to leave most other texts out of the shuffle.
SLOTS = 1 << 20
#: The low bits of a piece's number say how many common pieces its set can do without.
SPARE_BITS = 16


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text with fewer words has its words as one n-gram."""
    data, offsets = text_bytes(texts)
    words = Words(data, offsets)
    hashes = Hasher(LOWER[data])(words.starts, words.ends)
    grams = shingle_hashes(hashes, size)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            s = np.sort(grams[a:b - size + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        else:
            out.append(shingle_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return out


def set_hash(s: np.ndarray) -> int:
    """A signed 64-bit name of a set of n-grams."""
    return int(mix(np.bitwise_xor.reduce(mix(s + np.uint64(len(s))), keepdims=True)).view(np.int64)[0]) if len(s) else 0


class Bands:
    """Bands of set sizes such that linked sets are in the same band or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.low = percent, [1, 1 * 100 // percent + 1]

    def of(self, n: int) -> int:
        while self.low[-1] <= n:
            self.low.append(self.low[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.low, n, "right")) - 1

    def differences(self, band: int) -> int:
        """In how many n-grams linked sets can differ, the larger being in this band."""
        self.of(self.low[band])
        while len(self.low) <= band + 1:
            self.of(self.low[-1])
        return 2 * (self.low[band + 1] - 1) * (100 - self.percent) // (100 + self.percent)


def pieces(s: np.ndarray, bands: Bands) -> np.ndarray:
    """The numbers on which a set meets all sets it may be linked with, also without the ``spare`` most common ones."""
    own, out = bands.of(len(s)), []
    for band in (own, own + 1):
        differ = bands.differences(band)
        spare = min(differ // 3, (1 << SPARE_BITS) - 1)
        kept = differ + 1 + spare
        total = kept + differ // 3
        piece = ((s >> np.uint64(32)) * np.uint64(total)) >> np.uint64(32)  # rises with s
        starts = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
        values, sizes, names = np.bitwise_xor.reduceat(s, starts), np.diff(np.append(starts, len(s))), piece[starts]
        if len(starts) < kept:  # then empty pieces count too
            empty = np.setdiff1d(np.arange(total, dtype=np.uint64), names)[:kept - len(starts)]
            names = np.concatenate((names, empty))
            values = np.concatenate((values, np.zeros(len(empty), np.uint64)))
        elif len(starts) > kept:
            full = np.argsort(-sizes, kind="stable")[:kept]
            names, values = names[full], values[full]
        out.append(mix(values ^ mix(names + np.uint64(band << 32))) >> np.uint64(SPARE_BITS) << np.uint64(SPARE_BITS) | np.uint64(spare))
    return np.concatenate(out)


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                sets = ngram_sets(part.column(1), size)
                yield pa.record_batch([part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                       pa.array([set_hash(s) for s in sets], pa.int64())], ["doc", "n_ngrams", "node"])
    return run


def _emit_pieces(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()
        for batch in batches:
            for part in text_slices(batch):
                keys, nodes = [], []
                for s in ngram_sets(part.column(0), size):
                    if len(s) and (node := set_hash(s)) not in seen:
                        if len(seen) < REMEMBERED:
                            seen.add(node)
                        keys.append(pieces(s, bands))
                        nodes.append(np.full(len(keys[-1]), node))
                if keys:
                    yield pa.record_batch([np.concatenate(keys).view(np.int64), np.concatenate(nodes)], ["piece", "node"])
    return run


def _meetings(found: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between sets that have a piece in common, each set without its most common pieces.

    A set that shares no more pieces than it can do without is linked with
    none, and drops out.
    """
    piece = Window.partitionBy("piece")
    shared = found.select("*", F.min("node").over(piece).alias("a"), F.max("node").over(piece).alias("b"), F.count("*").over(piece).alias("n"))
    shared = shared.where("a < b").select("piece", "node", "n").distinct()
    spare = F.col("piece").bitwiseAND((1 << SPARE_BITS) - 1)
    common = Window.partitionBy("node", "spare").orderBy(F.desc("n"), "piece")
    rest = shared.withColumn("spare", spare).withColumn("place", F.row_number().over(common)).where("place > spare")
    return rest.select(F.min("node").over(piece).alias("a"), F.col("node").alias("b")).where("a < b")


def _compare(size: int, percent: int):
    """Every pair of different sets in one candidate group, or between two blocks of it."""
    def run(table: pa.Table) -> pa.Table:
        nodes, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
        sets = [s for part in text_slices(table.select(["text"]).combine_chunks().to_batches()[0])
                for s in ngram_sets(part.column(0), size)]
        first, second = table.column("block_a")[0].as_py(), table.column("block_b")[0].as_py()
        sizes = np.array([len(s) for s in sets])
        own = {node: i for i, node in enumerate(nodes.tolist()) if set_hash(sets[i]) == node}  # an id may have other texts
        own = np.fromiter(own.values(), np.int64)
        order = own[np.argsort(sizes[own], kind="stable")]
        nodes, copies, block, sizes = nodes[order], copies[order], block[order], sizes[order]
        flat = np.concatenate([sets[i] for i in order])
        _, flat = np.unique(flat, return_inverse=True)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        marks, links, root = np.zeros(flat.max() + 1, np.int64), np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for i in range(len(nodes) - 1):
            to = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
            if to <= i + 1:
                continue
            mine = flat[starts[i]:starts[i + 1]]
            marks[mine] = 1
            common = np.add.reduceat(marks[flat[starts[i + 1]:starts[to]]], starts[i + 1:to] - starts[i + 1])
            marks[mine] = 0
            linked = 100 * common >= percent * (sizes[i] + sizes[i + 1:to] - common)
            if first != second:
                linked &= block[i + 1:to] != block[i]
            if linked.any():
                j = np.flatnonzero(linked) + i + 1
                links[i] += copies[j].sum()
                links[j] += copies[i]
                joined = np.unique(np.append(root[j], root[i]))
                root[np.isin(root, joined)] = joined[0]
        least = nodes.copy()
        np.minimum.at(least, root, nodes)
        return pa.table({"a": nodes, "b": least[root], "links": links})
    return run


def ngram_join(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               size: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose word n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are separated by ASCII white space; A-Z count as a-z. Returns one
    row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id that links lead to, its own included),
    ``n_links`` (other rows it is linked with), ``node`` (the set's hash) and
    ``root`` (one of its component's nodes, the same for all).

    A null, empty or blank text has an empty set: no links, and its own id
    as component. Rows with equal texts are linked, repeated ids included. A
    text that only has null ids is linked with equal texts alone. No row is
    dropped, whatever the size of a group.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
    rows = checkpoint(texts.mapInArrow(_describe(size), "doc bigint, n_ngrams bigint, node bigint"))
    sets = rows.where("n_ngrams > 0").groupBy("node").agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies"), F.first("n_ngrams").alias("n_ngrams"))

    groups = connected_components(_meetings(texts.select("text").mapInArrow(_emit_pieces(size, percent), "piece bigint, node bigint")))

    blocks = F.ceil(F.sum("n_ngrams") / BLOCK_NGRAMS).cast("int")
    members = checkpoint(groups.join(sets, "node"))
    large = members.groupBy("root").agg(blocks.alias("blocks"))
    members = (members.join(large, "root").where("doc is not null")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("doc", "node", "copies", "root", "block", F.least("block", "other").alias("block_a"),
                       F.greatest("block", "other").alias("block_b")))
    slot = F.pmod(F.xxhash64("doc"), F.lit(SLOTS)).alias("slot")
    near = texts.select("*", slot).join(F.broadcast(members.select(slot).distinct()), "slot", "left_semi").drop("slot")
    compared = checkpoint(
        members.join(near, "doc").groupBy("root", "block_a", "block_b")
        .applyInArrow(_compare(size, percent), "a bigint, b bigint, links bigint"))
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = connected_components(compared.select("a", "b"))

    whole = sets.join(linked, "node", "left").join(links, "node", "left")
    whole = whole.withColumn("root", F.coalesce("root", "node"))
    least = whole.groupBy("root").agg(F.min("doc").alias("component_id"))
    classes = whole.where("copies > 1 or links > 0").join(least, "root").select(
        "node", "root", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(classes, "node", "left").select(
        F.col("doc").alias("doc_id"), F.col("n_ngrams").alias("n_shingles"),
        F.coalesce("component_id", "doc").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "node", F.coalesce("root", "node").alias("root"))


def _tag(size: int, column: int, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column):
                nodes = pa.array([set_hash(s) for s in ngram_sets(part.column(column), size)], pa.int64())
                yield pa.record_batch([*part.columns, nodes], [*part.schema.names, name])
    return run


def keep_one(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             size: int = 5, percent: int = 80) -> DataFrame:
    """The table without near copies: of each component of ``ngram_join`` the row with the smallest id stays.

    All columns stay as they are. Texts without words are no copies of each
    other and stay. Of repeated rows one stays; null ids come last.
    """
    found = checkpoint(ngram_join(documents, id_column, text_column, size, percent).where("n_links > 0"))
    best = found.groupBy("root", "node", "doc_id").agg(F.count("*").alias("rows")).groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "node", "rows")).alias("best"))
    node, own, stays, repeats = fresh_names(documents, "set_node", "class_node", "stays", "repeats")
    classes = checkpoint(found.select("root", "node").distinct().join(best, "root").select(
        F.col("node").alias(own), F.when(F.col("node") == F.col("best.node"), F.struct(F.col("best.doc_id").alias("id"))).alias(stays),
        F.col("best.rows").alias(repeats)))
    tagged = documents.mapInArrow(_tag(size, documents.columns.index(text_column), node), StructType([*documents.schema.fields, StructField(node, LongType())]))
    joined = tagged.join(classes, F.col(node) == F.col(own), "left").where(
        F.col(own).isNull() | F.col(stays).isNotNull() & F.col(f"{stays}.id").eqNullSafe(F.col(id_column).cast("bigint")))
    single = F.col(own).isNull() | (F.col(repeats) == 1)
    kept = joined.where(single)
    if classes.where(F.col(repeats) > 1).head(1):
        kept = kept.unionByName(joined.where(~single).dropDuplicates([node]))
    return kept.select(*[F.col(f"`{c}`") for c in documents.columns])
