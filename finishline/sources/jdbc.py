"""Synchronising a loaded batch with a relational warehouse over JDBC.

The relational database keeps the authoritative event keys. Before loading,
the existing identity hashes are read from it (only that column, split over
``partitions`` range reads on the id); after loading, the new rows are
appended parents first (state, city, date, event, modality) so foreign keys
always find their parent. Appends go through Spark's JDBC writer, one
connection per partition in batches of ``batch_size`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finishline.session import checkpoint
from finishline.sources.warehouse import VERSIONED, conform

PARENTS_FIRST = ["state", "city", "date", "event", "modality", "category", "result"]


def read_event_keys(spark: SparkSession, url: str, properties: dict, table: str = "event",
                    partitions: int = 8) -> DataFrame:
    """The stored identity hashes (and ids) of the relational event table."""
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b",
                              properties=properties).first())
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    return (spark.read.jdbc(url, f"(SELECT id, hash_slug FROM {table}) e", column="id",
                            lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=partitions,
                            properties=properties))


def added_rows(changes: dict[str, DataFrame], stored_ids: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The changes of a batch without the rows that refresh a stored one: those whose ``id`` is in ``stored_ids`` of their table."""
    return {t: df.join(stored_ids[t].select("id"), "id", "left_anti") if t in stored_ids else df for t, df in changes.items()}


def append_changes(changes: dict[str, DataFrame], url: str, properties: dict,
                   batch_size: int = 10_000, max_connections: int = 16) -> None:
    """Append the new rows of a loaded batch, parents first.

    Only tables whose rows are all new may be passed (city, event, modality,
    category, result, and new states and dates); updates to stored rows are
    not sent.
    """
    for table in PARENTS_FIRST:
        df = changes.get(table)
        if df is None:
            continue
        (conform(df, table).coalesce(max_connections).write
         .option("batchsize", batch_size)
         .jdbc(url, table, mode="append", properties=properties))


def sync_warehouse_jdbc(spark: SparkSession, load_batch, url: str, properties: dict) -> dict[str, DataFrame]:
    """Load a card batch against the relational event keys and append the new rows.

    ``load_batch`` is called with the stored event keys and must return the
    changes of the batch (a dict of DataFrames, as ``CardLoad.changes()``).
    Refreshed states and dates are not sent, as the tables have them. The
    stored ids that tell them apart are kept before the first row is sent.
    Returns what was sent.
    """
    keys = read_event_keys(spark, url, properties)
    stored = {t: checkpoint(spark.read.jdbc(url, f"(SELECT id FROM {t}) s", properties=properties)) for t in VERSIONED}
    changes = added_rows(load_batch(keys), stored)
    append_changes(changes, url, properties)
    return changes
