"""Reading the landed tables with fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline import schemas


def table_path(data_dir: str, name: str) -> str:
    """A landed table is one Parquet file or folder named ``<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read a landed table; with a schema, columns are selected and cast to it."""
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages", schemas.LISTING_PAGES)


def read_event_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_cards", schemas.EVENT_CARDS)


def read_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "race_results", schemas.RACE_RESULTS)
