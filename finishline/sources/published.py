"""Flat data sets for other teams: files divided by columns, replaced as a whole.

Each publication is a batch of its own and counts once it is committed.
Readers see the last one, so publishing again never mixes or repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finishline.sources import warehouse as W


def publish(rows: DataFrame, location: str, divide_by: dict[str, Column]) -> DataFrame:
    """Write ``rows`` under ``location``, one folder for each value of ``divide_by``, and return them as written.

    Small divisions are one file each; large ones are written by several
    tasks. ``rows`` keep all of their columns: a value that a folder's name
    can't hold, such as an empty text, is only lost in the name.
    """
    spark, n = rows.sparkSession, (W.last_batch(rows.sparkSession, location) or 0) + 1
    divided = rows.withColumns({**divide_by, "batch_id": F.lit(n).cast("bigint")})
    (divided.hint("rebalance", *divide_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *divide_by).parquet(os.path.join(location, "rows")))
    W.write_batch(spark, location, n, {})
    return last_published(spark, location, divided.schema).select(*rows.columns)


def last_published(spark, location: str, schema: T.StructType) -> DataFrame:
    """What the last publication under ``location`` holds."""
    n = W.last_batch(spark, location)
    return W.of_committed_batches(spark, location, "rows", schema).where(F.col("batch_id") == n)
