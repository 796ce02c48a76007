"""Small DataFrame helpers of the operators in this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finishline.session import checkpoint
from finishline.sources.tables import read_table

__all__ = ["checkpoint", "fresh_names", "numbered", "read_documents"]


def fresh_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until no column of ``df`` has it (case ignored)."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """``df`` with column ``name``: each row's place in ``order``, from 1.

    Rows are sorted in ranges of about equal size, one to a task, and written
    to the shared checkpoint folder with their place in the range. What the
    ranges before it hold is then added; only that sum, over one row a range,
    is in one task. Choosing the ranges reads ``df`` once more, so it should
    be a written table.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at, part, before = fresh_names(df, "_at", "_range", "_before")
    rows = checkpoint(df.repartitionByRange(ranges, *order).sortWithinPartitions(*order).select(
        "*", F.monotonically_increasing_id().alias(at))).withColumn(part, F.shiftright(at, 33))
    sizes = rows.groupBy(part).agg(F.count("*").alias(before))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sizes.select(part, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    place = F.col(before) + F.col(at).bitwiseAND((1 << 33) - 1) + 1
    return rows.join(F.broadcast(sums), part).select(*df.columns, place.cast("bigint").alias(name))
