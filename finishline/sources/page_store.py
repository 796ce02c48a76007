"""Landed listing pages, parsed once when they land.

A folder of pages that come in batches::

    <location>/pages/batch_id=<n>/part-*.parquet     one row per landing, with the event anchors of its HTML
    <location>/_commits/batch_id=<n>/part-*.parquet  one row per batch that landed as a whole

Landing a batch again replaces it. What is derived later, the crawls' cut-off
and the cards of the pages that are kept, reads flags and anchors only. The
HTML itself is needed again only where two different responses for a page
tie in time and status.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finishline import schemas
from finishline.operators import cards as X
from finishline.operators import crawl as P
from finishline.schemas import PAGE_KEY
from finishline.session import checkpoint
from finishline.sources import warehouse as W
from finishline.sources.pages import spread_for_parsing

LANDINGS = T.StructType([
    *schemas.LISTING_PAGES.fields,
    T.StructField("anchors", T.ArrayType(T.StructType(X.ANCHOR_SCHEMA.fields[2:]))),
    T.StructField("is_error", T.BooleanType()),
    T.StructField("has_events", T.BooleanType()),
    T.StructField("digest", T.StringType()),
    T.StructField("landing", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def land_pages(spark: SparkSession, location: str, pages: DataFrame, batch_id: int) -> None:
    """Parse and store the listing responses of one batch, in place of what it stored before."""
    parsed = X.with_anchors(spread_for_parsing(pages, pages)).select(
        "*", P.http_error("status").alias("is_error"), P.has_events("html").alias("has_events"), F.md5("html").alias("digest"),
        F.monotonically_increasing_id().alias("landing"), F.lit(batch_id).cast("bigint").alias("batch_id"))
    (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
     .parquet(os.path.join(location, "pages")))
    W.write_batch(spark, location, batch_id, {})


def landings(spark: SparkSession, location: str, upto_batch: int | None = None) -> DataFrame:
    """Every landing of the batches that landed as a whole, up to one of them if given."""
    return W.of_committed_batches(spark, location, "pages", LANDINGS, upto_batch)


def current_pages(landed: DataFrame) -> DataFrame:
    """The flags of each crawl page, by its earliest landing; ties as in ``scan_landed_pages``."""
    when = [*PAGE_KEY, "fetched_at", "status"]
    texts = F.count_distinct(F.coalesce("digest", F.lit("")))
    tied = not landed.groupBy(*when).agg(texts.alias("texts")).where("texts > 1").isEmpty()
    order = ["fetched_at", "status", *([F.col("html").asc_nulls_last()] if tied else []), "url", "batch_id", "landing"]
    first = Window.partitionBy(*PAGE_KEY).orderBy(*order)
    return (landed.withColumn("_n", F.row_number().over(first)).where("_n = 1")
            .select(*PAGE_KEY, "fetched_at", "is_error", "has_events", "batch_id", "landing"))


def finished_crawls(pages: DataFrame) -> DataFrame:
    """Crawls that have a page without events: nothing more is expected of them."""
    return pages.where(~F.col("has_events")).select("crawl_id").distinct()


def has_unfinished_crawls(landed: DataFrame) -> bool:
    pages = current_pages(landed)
    return not pages.join(finished_crawls(pages), "crawl_id", "left_anti").isEmpty()


def crawled_pages(landed: DataFrame, finished_only: bool = False) -> DataFrame:
    """The pages that the full crawl keeps, each with the ``batch_id`` and ``landing`` that hold it."""
    pages = checkpoint(current_pages(landed))
    if finished_only:
        pages = pages.join(finished_crawls(pages), "crawl_id", "left_semi")
    return P.crawl_full(pages, pages).select(*PAGE_KEY, "batch_id", "landing")


def cards_of_pages(landed: DataFrame, pages: DataFrame) -> DataFrame:
    """Event cards of some of the landed pages, from the anchors stored with them."""
    anchors = landed.join(pages.select("batch_id", "landing"), ["batch_id", "landing"], "left_semi").select(*PAGE_KEY, F.inline("anchors"))
    return X.events_of_anchors(anchors)


def crawled_cards(landed: DataFrame, finished_only: bool = False) -> DataFrame:
    """Event cards of the pages that the full crawl keeps."""
    return cards_of_pages(landed, crawled_pages(landed, finished_only))
