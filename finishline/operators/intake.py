"""Taking rows into new tables that hold the declared constraints.

A database refuses a row that breaks a column rule, points to no parent or
repeats a key, and what it refuses stands in nobody's way. Tables are filled
from parents to children, each by ascending id.

Where rows share keys, which of them is refused depends on the rows before
it: a row that repeats a refused one may still be taken in. This is settled
in rounds over the rows that share a key at all. In each, a row that comes
first under all of its keys is taken in, and rows that share a key with it
are refused. Rounds end when no row is left, mostly after one or two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.operators.audit import column_rules
from finishline.schemas import FOREIGN_KEYS, UNIQUE_KEYS
from finishline.session import checkpoint

#: Parents before children.
FILL_ORDER = ["state", "city", "date", "category", "event", "modality", "result"]


def _with_firsts(rows: DataFrame, keys: list[list[str]]) -> DataFrame:
    """Add for each key the first row with the same value (``_first<i>``) and their number (``_n<i>``); null if a part is null."""
    for i, key in enumerate(keys):
        firsts = rows.dropna(subset=key).groupBy(*key).agg(F.min(F.struct("id", "_row")).alias(f"_first{i}"), F.count("*").alias(f"_n{i}"))
        rows = rows.join(firsts, key, "left")
    return rows


def repeated_keys(rows: DataFrame, keys: list[list[str]]) -> DataFrame:
    """``_row`` of every row that has a key in common with a row taken in before it.

    ``rows`` have ``id``, which orders them, and a unique ``_row``.
    """
    columns = list(dict.fromkeys(["id", "_row", *[c for key in keys for c in key]]))
    shared = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"_n{i}") > 1, F.lit(False)) for i in range(len(keys))])
    open_rows = checkpoint(_with_firsts(rows.select(*columns), keys).where(shared).select(*columns))
    refused = [open_rows.select("_row").limit(0)]
    firsts = [F.coalesce(F.col(f"_first{i}._row"), F.col("_row")) for i in range(len(keys))]
    while not open_rows.isEmpty():
        judged = checkpoint(_with_firsts(open_rows, keys).select(*columns, F.array_distinct(F.array(*firsts)).alias("_firsts")))
        taken = judged.where(F.col("_firsts") == F.array("_row")).select(F.col("_row").alias("_taken"))
        behind = judged.select("_row", F.explode("_firsts").alias("_taken")).join(taken, "_taken").select("_row").distinct()
        late = checkpoint(behind.join(taken, behind["_row"] == taken["_taken"], "left_anti"))
        refused.append(late)
        open_rows = checkpoint(judged.join(behind, "_row", "left_anti").select(*columns))
    return reduce(DataFrame.unionByName, refused)


def take_in(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split stored tables into the rows that new tables take in, by table, and the rows refused.

    Refused rows are ``table_name``, ``row_id`` and the first ``reason`` that
    applies: ``column``, ``parent`` or ``key``. A key with a null part never
    repeats another.
    """
    taken, refused = {}, []
    for t in FILL_ORDER:
        fails = reduce(lambda a, b: a | b, [F.coalesce(rule, F.lit(False)) for _, rule in column_rules(t)])
        rows = tables[t].select("*", F.monotonically_increasing_id().alias("_row"), F.when(fails, F.lit("column")).alias("reason"))
        for child, column, parent in FOREIGN_KEYS.values():
            if child == t:
                ids = taken[parent].select(F.col("id").alias(column), F.lit(True).alias("_known")).distinct()
                rows = rows.join(ids, column, "left").withColumn(
                    "reason", F.when(F.col("_known").isNull(), F.coalesce("reason", F.lit("parent"))).otherwise(F.col("reason"))).drop("_known")
        rows = checkpoint(rows)
        late = repeated_keys(rows.where("reason is null"), [key for table, key in UNIQUE_KEYS.values() if table == t])
        judged = checkpoint(rows.join(late.withColumn("_late", F.lit("key")), "_row", "left")
                            .withColumn("reason", F.coalesce("reason", "_late")).drop("_row", "_late"))
        taken[t] = judged.where("reason is null").drop("reason")
        refused.append(judged.where("reason is not null").select(
            F.lit(f"wh_{t}").alias("table_name"), F.col("id").cast("bigint").alias("row_id"), "reason"))
    return taken, reduce(DataFrame.unionByName, refused)
