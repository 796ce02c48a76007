"""The stored warehouse: seven tables, read from files and written per batch.

Layout of a warehouse folder (one writer at a time)::

    <location>/<table>/batch_id=<n>/part-*.parquet   rows batch n inserted or changed
    <location>/_commits/batch_id=<n>/part-*.parquet  one row per committed batch

A batch writes only the rows it added or changed, into its own partition,
with dynamic partition overwrite: re-running a batch after a failure
replaces its own partition and nothing else, so a retried job never
duplicates rows. The commit row is written last, and the ids of batches grow,
so readers see committed batches by taking those up to the last committed
one. They take the latest version of each row id (ids never change once
given, so append-only tables simply union their partitions).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finishline.schemas import WAREHOUSE, WAREHOUSE_TABLES
from finishline.sources.tables import read_table

# Tables whose stored rows a load may change (state names, date weekdays).
VERSIONED = {"state", "date"}


@dataclass
class Warehouse:
    state: DataFrame
    city: DataFrame
    date: DataFrame
    event: DataFrame
    modality: DataFrame
    category: DataFrame
    result: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **tables) -> "Warehouse":
        d = {name: df for name, df in self.items()}
        d.update(tables)
        return Warehouse(**d)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of a warehouse table, in schema order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE[table].fields])


def read_stored_tables(spark: SparkSession, data_dir: str, prefix: str = "wh_") -> Warehouse:
    """The stored warehouse as landed files ``<prefix><table>.parquet``."""
    return Warehouse(**{t: conform(read_table(spark, data_dir, prefix + t), t) for t in WAREHOUSE_TABLES})


def empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(**{t: spark.createDataFrame([], WAREHOUSE[t]) for t in WAREHOUSE_TABLES})


def create_tables(spark: SparkSession, location: str) -> None:
    """Create the seven empty tables under ``location``; running it again changes nothing."""
    if last_batch(spark, location) is None:
        initialize(spark, location, empty_warehouse(spark))


def _read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A table written in parts; None if no part was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None


def _commits(spark: SparkSession, location: str) -> DataFrame | None:
    """One row, ``batch_id``, for each committed batch."""
    schema = T.StructType([T.StructField("committed_at", T.TimestampType()), T.StructField("batch_id", T.LongType())])
    found = _read_parts(spark, os.path.join(location, "_commits"), schema)
    return None if found is None else found.select("batch_id")


def last_batch(spark: SparkSession, location: str) -> int | None:
    """The largest id of a committed batch; None if there is none."""
    commits = _commits(spark, location)
    return None if commits is None else commits.agg(F.max("batch_id")).first()[0]


def is_committed(spark: SparkSession, location: str, batch_id: int) -> bool:
    commits = _commits(spark, location)
    return commits is not None and not commits.where(F.col("batch_id") == batch_id).isEmpty()


def of_committed_batches(spark: SparkSession, location: str, table: str, schema: T.StructType, upto_batch: int | None = None,
                         commits_in: str | None = None) -> DataFrame:
    """Rows of a table below ``location`` that committed batches wrote, with their ``batch_id``.

    ``commits_in`` names the folder whose commits count, if it is another one.
    """
    last = last_batch(spark, commits_in or location)
    return _upto(spark, os.path.join(location, table), schema, last if upto_batch is None or last is None else min(last, upto_batch))


def _upto(spark: SparkSession, path: str, schema: T.StructType, last: int | None) -> DataFrame:
    """Rows of batches up to ``last``; the files of others are not read."""
    schema = T.StructType([f for f in schema.fields if f.name != "batch_id"] + [T.StructField("batch_id", T.LongType())])
    rows = None if last is None else _read_parts(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows.where(F.col("batch_id") <= last)


def batch_rows(spark: SparkSession, location: str, table: str, batch_id: int) -> DataFrame:
    """Rows that one batch added or changed in one table."""
    return of_committed_batches(spark, location, table, WAREHOUSE[table]).where(F.col("batch_id") == batch_id)


def read_warehouse(spark: SparkSession, location: str, base: Warehouse | None = None,
                   upto_batch: int | None = None) -> Warehouse:
    """The warehouse as of its last committed batch (or ``upto_batch``).

    ``base`` holds stored tables kept elsewhere (for example landed files);
    batches in ``location`` are layered on top of it.
    """
    last, tables = last_batch(spark, location), {}
    if last is None and base is not None:
        return Warehouse(**{t: conform(df, t) for t, df in base.items()})
    for t in WAREHOUSE_TABLES:
        df = _upto(spark, os.path.join(location, t), WAREHOUSE[t], last if upto_batch is None or last is None else min(last, upto_batch))
        if base is not None:
            df = conform(base.table(t), t).withColumn("batch_id", F.lit(-1).cast("bigint")).unionByName(df)
        if t in VERSIONED:
            w = Window.partitionBy("id").orderBy(F.col("batch_id").desc())
            df = df.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1)
        tables[t] = conform(df, t)
    return Warehouse(**tables)


def write_batches(spark: SparkSession, location: str, changes: dict[str, DataFrame],
                  batch_ids, batch_col: str | None = None) -> None:
    """Write the rows one or more batches added or changed, then commit those batches.

    Rows carry their batch in ``batch_col``; without it every row belongs to
    the single batch in ``batch_ids``. ``batch_ids`` is a list of ids or a
    one-column DataFrame of them. Dynamic partition overwrite makes a
    retried write replace exactly the batches it holds. The commit rows are
    written after every table.
    """
    if batch_col is None and (isinstance(batch_ids, DataFrame) or len(batch_ids) != 1):
        raise ValueError("rows of several batches need a batch column")

    def write(df: DataFrame, name: str) -> None:
        # Rows of a batch go to one task, or to several by size, so a batch is few files however many tasks made it.
        df = df.hint("rebalance", "batch_id") if batch_col else df
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(os.path.join(location, name)))

    for t in WAREHOUSE_TABLES:
        df = changes.get(t)
        if df is None:
            continue
        b = F.col(batch_col) if batch_col else F.lit(batch_ids[0])
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE[t].fields]
        write(df.select(*cols, b.cast("bigint").alias("batch_id")), t)
    if isinstance(batch_ids, DataFrame):
        commits = batch_ids.select(F.col(batch_ids.columns[0]).cast("bigint").alias("batch_id")).distinct()
    else:
        commits = spark.createDataFrame([(int(b),) for b in batch_ids], "batch_id bigint")
    write(commits.select(F.current_timestamp().alias("committed_at"), "batch_id"), "_commits")


def write_batch(spark: SparkSession, location: str, batch_id: int, changes: dict[str, DataFrame]) -> None:
    """Write and commit the rows a single batch added or changed."""
    write_batches(spark, location, changes, [batch_id])


def initialize(spark: SparkSession, location: str, stored: Warehouse) -> None:
    """Seed a warehouse folder with stored tables as batch 0."""
    write_batch(spark, location, 0, {t: df for t, df in stored.items()})
