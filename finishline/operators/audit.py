"""Constraint audits of a stored warehouse.

Parquet tables enforce none of the declared NOT NULL, length, range, CHECK,
unique or foreign-key rules, so each is a table job here. Column rules are
evaluated per row into an array of failed rule names and exploded (one
narrow pass per table). Repeated keys are found with a partially
aggregated count per key, joined back only for the keys that repeat;
orphans are one anti-join per foreign key.

Audits read the tables as stored (no casts), so a value that does not fit
its declared type is reported rather than failing the read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.schemas import (CHECKS, FOREIGN_KEYS, INTEGER_RANGE, MAX_LENGTH, NULLABLE,
                                UNIQUE_KEYS, WAREHOUSE, WAREHOUSE_TABLES)

NUL = "\u0000"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_rules(table: str) -> list[tuple[str, F.Column]]:
    """(rule name, failing condition) of every column rule of one table."""
    rules = []
    for f in WAREHOUSE[table].fields:
        if f.name not in NULLABLE.get(table, set()):
            rules.append((f"not_null:{f.name}", F.col(f.name).isNull()))
    for c, n in MAX_LENGTH.get(table, {}).items():
        rules.append((f"too_long:{c}", F.length(F.col(c)) > n))
    for c in MAX_LENGTH.get(table, {}):
        rules.append((f"nul:{c}", F.col(c).contains(NUL)))
    for c, (lo, hi) in INTEGER_RANGE.get(table, {}).items():
        rules.append((f"out_of_range:{c}", ~F.col(c).cast("decimal(38,0)").between(lo, hi)))
    for c, (lo, hi) in CHECKS.get(table, {}).items():
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (F.col(c) < lo)
        if hi is not None:
            cond = cond | (F.col(c) > hi)
        rules.append((f"check:{c}", cond))
    return rules


def audit_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row id, failed column rule); NULL passes all but not_null."""
    frames = []
    for t in WAREHOUSE_TABLES:
        df = tables[t]
        failed = F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in column_rules(t)]),
            lambda x: x.isNotNull())
        frames.append(df.select(F.lit(f"wh_{t}").alias("table_name"), F.col("id").cast("bigint").alias("row_id"),
                                F.explode(failed).alias("rule")))
    return _union(frames)


def audit_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose primary or unique key value occurs more than once (keys with a NULL never collide)."""
    frames = []
    for name, (t, key) in UNIQUE_KEYS.items():
        rows = tables[t].dropna(subset=key).select("id", *key)
        repeated = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("group_size"))
                    .filter(F.col("group_size") > 1))
        frames.append(rows.join(repeated, key).select(
            F.lit(name).alias("constraint_name"), F.lit(f"wh_{t}").alias("table_name"),
            F.col("id").cast("bigint").alias("row_id"), F.col("group_size").cast("bigint")))
    return _union(frames)


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent id."""
    frames = []
    for name, (child, col, parent) in FOREIGN_KEYS.items():
        ids = tables[parent].select(F.col("id").alias("_pid")).distinct()
        c = tables[child].filter(F.col(col).isNotNull()).select("id", col)
        frames.append(c.join(ids, c[col] == ids["_pid"], "left_anti").select(
            F.lit(name).alias("constraint_name"), F.lit(f"wh_{child}").alias("table_name"),
            F.col("id").cast("bigint").alias("row_id"), F.col(col).cast("bigint").alias("missing_id")))
    return _union(frames)


def audit_warehouse(tables: dict[str, DataFrame]) -> DataFrame:
    """Column rules, repeated keys and orphans as one (table_name, row_id, rule) report."""
    uniq = audit_unique(tables).select("table_name", "row_id", F.col("constraint_name").alias("rule"))
    fks = audit_foreign_keys(tables).select("table_name", "row_id", F.col("constraint_name").alias("rule"))
    return audit_columns(tables).unionByName(uniq).unionByName(fks)


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([tables[t].agg(F.count(F.lit(1)).alias("table_rows"))
                   .select(F.lit(f"wh_{t}").alias("table_name"), "table_rows") for t in WAREHOUSE_TABLES])


def audit_summary(violations: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule) with each table's row count."""
    counts = violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
    return counts.join(F.broadcast(table_sizes(tables)), "table_name").select(
        "table_name", "rule", "violations", F.col("table_rows").cast("bigint"))
