"""Mixing sources to target weights with proportionate-fair (Pfair) scheduling.

Each source is cut into blocks of equal size. A source with the share ``w``
of all weights may not start its ``k``-th block before time ``(k - 1) / w``
and has to start it by ``k / w``. Of the blocks that may start, the one with
the earliest deadline goes next. At every moment each source then has had its
weight's share of all blocks, to within less than one block.

The schedule covers all blocks of the corpus with the exact weights. It is
worked out as a single SQL expression from one number of blocks per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finishline.llm.frames import checkpoint, fresh_names

#: Steps of the schedule after which waiting blocks are sorted anew.
STEPS = 256
#: Documents numbered in one task.
BUCKET_ROWS = 50_000


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _turns(sources: Column) -> Column:
    """Turns of all blocks, as ``(turn, source)``, from an array of ``(source, blocks, weight)``."""
    big = lambda n: F.lit(n).cast("bigint")

    def blocks(total):
        return F.array_sort(F.flatten(F.transform(sources, lambda s, i: F.transform(F.sequence(big(1), s["blocks"]), lambda k: F.struct(
            (k * total / s["weight"]).alias("due"), i.alias("i"), F.floor((k - 1) * total / s["weight"]).alias("free"))))))

    def in_order(by_due, by_release):
        # A step lets one more block wait, named by its place in order of deadlines, or gives the next turn to the first that waits.
        def step(state, _):
            new, first = F.get(by_release, state["next"]), F.array_min(state["waiting"])
            return (F.when((new["free"] <= state["turn"]) | (first.isNull() & new.isNotNull()), F.struct(
                        F.greatest(state["turn"], new["free"]).alias("turn"), (state["next"] + 1).alias("next"),
                        F.array_append(state["waiting"], new["place"]).alias("waiting"), state["done"].alias("done")))
                    .when(first.isNull(), state)
                    .otherwise(F.struct((state["turn"] + 1).alias("turn"), state["next"].alias("next"), F.array_remove(state["waiting"], first).alias("waiting"),
                                        F.array_append(state["done"], F.struct(state["turn"].alias("turn"), first.alias("place"))).alias("done"))))

        # So many steps take no more than that many blocks, so only the first of those that wait need to be looked at.
        def steps(state, _):
            def run(waiting):
                start = F.struct(state["turn"].alias("turn"), state["next"].alias("next"), F.slice(waiting, 1, STEPS).alias("waiting"),
                                 F.expr("cast(array() as array<struct<turn:bigint,place:int>>)").alias("done"))
                rest = F.slice(waiting, F.lit(STEPS + 1), F.greatest(F.lit(0), F.size(waiting) - STEPS))
                return _let(F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step), lambda end: F.struct(
                    end["turn"].alias("turn"), end["next"].alias("next"), F.concat(end["waiting"], rest).alias("waiting"),
                    F.array_append(state["done"], end["done"]).alias("done")))
            return _let(F.array_sort(state["waiting"]), run)

        start = F.struct(big(0).alias("turn"), F.lit(0).alias("next"), F.expr("cast(array() as array<int>)").alias("waiting"),
                         F.expr("cast(array() as array<array<struct<turn:bigint,place:int>>>)").alias("done"))
        done = F.aggregate(F.sequence(F.lit(0), F.floor(F.size(by_due) * 2 / STEPS).cast("int")), start, steps, lambda s: F.flatten(s["done"]))
        return F.transform(done, lambda x: F.struct(x["turn"].alias("turn"), F.get(sources, F.get(by_due, x["place"])["i"])["source"].alias("source")))

    released = lambda by_due: F.array_sort(F.transform(by_due, lambda b, place: F.struct(b["free"].alias("free"), place.alias("place"))))
    total = F.aggregate(sources, F.lit(0.0), lambda t, s: t + s["weight"])
    return _let(_let(total, blocks), lambda by_due: _let(released(by_due), lambda by_release: in_order(by_due, by_release)))


def schedule(sources: DataFrame) -> DataFrame:
    """The ``turn``, from 0, of every block of ``sources(source, blocks, weight)``: one row ``(turn, source)`` each.

    A source's blocks take its turns in order. After its last one, its turns
    stay empty and the others go on in their proportions.
    """
    one = F.struct("source", F.col("blocks").cast("bigint").alias("blocks"), F.col("weight").cast("double").alias("weight"))
    return sources.agg(F.array_sort(F.collect_list(one)).alias("all")).select(F.inline(_let(F.col("all"), _turns)))


def tempered_weights(documents: DataFrame, source_column: str = "source", exponent: float = 0.5) -> DataFrame:
    """``(source, weight)`` of every source: its number of documents to the power ``exponent``.

    Documents without a source count as one more source, named null.
    """
    return documents.groupBy(F.col(source_column).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def mix_sources(documents: DataFrame, weights: DataFrame | dict[str | None, float], source_column: str = "source", text_column: str = "text",
                id_column: str = "doc_id", block_chars: int = 200_000, others_weight: float | None = None,
                turn_column: str = "mix_turn") -> DataFrame:
    """The documents in an order in which each source has its target weight's share of the text.

    ``weights`` are a table ``(source, weight)`` or a dictionary. Returns
    every row, with its columns and ``turn_column``: the turn, from 0, that
    its block has in the schedule. Rows are sorted by it. A block is
    ``block_chars`` characters of one source; a document belongs to the block
    in which it starts. Within a source the order is random but always the
    same. When a source ends, its turns stay empty and the others go on in
    their proportions. Sources without a weight, and rows without a source
    unless null has a weight, share ``others_weight`` (by default the least
    weight given) in proportion to their text. Null and empty texts count as
    one character.
    """
    spark = documents.sparkSession
    if isinstance(weights, dict):
        weights = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
    least = weights.agg(F.min("weight")).first()[0]
    if least is not None and least <= 0:
        raise ValueError("every source needs a weight above 0")
    key, size, order, bucket, start, turns = fresh_names(
        documents, "source_key", "text_size", "text_order", "order_bucket", "text_start", "source_turns")
    named = lambda column: F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))

    buckets = documents.count() // BUCKET_ROWS + 1
    rows = documents.withColumn(key, named(source_column))
    rows = rows.withColumn(size, F.greatest(F.lit(1), F.coalesce(F.char_length(text_column), F.lit(1))).cast("bigint"))
    rows = rows.withColumn(order, F.xxhash64(id_column, text_column)).withColumn(bucket, F.pmod(order, F.lit(buckets)))
    sums = checkpoint(rows.groupBy(F.col(key).alias("source"), F.col(bucket).alias("bucket")).agg(F.sum(size).alias("chars")))

    given = weights.groupBy(named("source").alias("source")).agg(F.sum("weight").alias("weight"))
    sources = sums.groupBy("source").agg(F.sum("chars").alias("chars")).join(given, "source", "left")
    others = sources.where("weight is null").agg(F.sum("chars")).first()[0] or 1
    sources = sources.select("source", (F.floor((F.col("chars") - 1) / block_chars) + 1).alias("blocks"),
                             F.coalesce("weight", F.col("chars") / others * (others_weight or least or 1.0)).alias("weight"))
    by_source = checkpoint(schedule(sources)).groupBy("source").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    # Each bucket of a source gets the turns of the blocks that it touches, and its start in the first of them.
    before = F.coalesce(F.sum("chars").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = sums.withColumn("before", before).join(by_source, "source")
    first, last = F.floor(F.col("before") / block_chars), F.floor((F.col("before") + F.col("chars") - 1) / block_chars)
    sums = checkpoint(sums.select(F.col("source").alias(key), F.col("bucket").alias(bucket), (F.col("before") % block_chars).alias("offset"),
                                  F.slice("turns", (first + 1).cast("int"), (last - first + 1).cast("int")).alias(turns)))
    earlier = Window.partitionBy(key, bucket).orderBy(order, id_column).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(start, F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    rows = rows.join(sums.withColumnRenamed("offset", f"{turns}_offset"), [key, bucket])
    block = F.floor((F.col(start) + F.col(f"{turns}_offset")) / block_chars).cast("int")
    rows = rows.withColumn(turn_column, F.get(turns, block))
    return rows.orderBy(turn_column, bucket, start, order).select(*[F.col(f"`{c}`") for c in documents.columns], turn_column)
