"""Deterministic surrogate ids without a single-partition sort.

New rows are dealt out by their (unique) key and sorted by it in each
partition. Partition ``p`` of ``n`` then gives its rows every ``n``-th id,
from the ``p``-th on. So no partition needs to know of the others, and as
keys are dealt out evenly, there are few gaps. The same input gets the same
ids as long as ``spark.sql.shuffle.partitions`` is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_id(table: DataFrame, column: str = "id") -> Column:
    """Largest stored id, 0 for an empty table, as a scalar subquery (no driver round trip)."""
    return table.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def deal_out(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows dealt out by their key, as ids are given."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols)


def ids_in_place(dealt: DataFrame, key_cols: list[str], start_after, which: Column, id_col: str = "id") -> DataFrame:
    """``assign_ids`` for those of the rows that ``which`` is true for, where all are dealt out already; others get null."""
    n = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = dealt.withColumn("_last", ~which).sortWithinPartitions("_last", *key_cols).withColumn("_at", F.monotonically_increasing_id())
    return placed.withColumn(id_col, F.when(~F.col("_last"), _nth_id(start_after, n)).cast("bigint")).drop("_at", "_last")


def _nth_id(start: Column, n: int) -> Column:
    partition, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    return start + 1 + place * n + partition


def assign_ids(rows: DataFrame, key_cols: list[str], start_after, id_col: str = "id", known: DataFrame | None = None) -> DataFrame:
    """Add ``id_col``: distinct ids above ``start_after`` for rows with unique ``key_cols``.

    ``known`` (``key_cols`` and ``id``) holds ids that keys were given
    before. They keep them; other keys get ids above all of those too.
    """
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    given = F.lit(None).cast("bigint")
    if known is not None:
        start, given = F.greatest(start, max_id(known)), F.col("_given")
        rows = rows.join(known.select(*key_cols, F.col("id").alias("_given")), key_cols, "left")
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = deal_out(rows, key_cols).sortWithinPartitions(*key_cols).withColumn("_at", F.monotonically_increasing_id())
    return dealt.withColumn(id_col, F.coalesce(given, _nth_id(start, n)).cast("bigint")).drop("_at", "_given")
