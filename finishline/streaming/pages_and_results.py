"""One stream of listing pages and athlete results, in which results wait for their events.

Both inputs are read by a single query, so they share a checkpoint and one
writer. A micro-batch is two batches of the warehouse: the cards of crawls
that are due, then the results that can be judged by then. Everything it
reads is what the micro-batch before it committed, so one that was
interrupted is done again in its place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from finishline import schemas
from finishline.operators import cards as X
from finishline.operators import load as L
from finishline.operators import results as R
from finishline.schemas import PAGE_KEY
from finishline.session import checkpoint
from finishline.sources import warehouse as W
from finishline.sources.page_store import current_pages, land_pages, landings
from finishline.streaming.loaders import _write_side, stream_reader

LOADED = T.StructType([T.StructField("crawl_id", T.LongType()), T.StructField("page_num", T.IntegerType())])
JUDGED = T.StructType([T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType()), T.StructField("event_id", T.LongType())])


def due_pages(pages: DataFrame, at_end: bool = False) -> DataFrame:
    """The pages that a full crawl keeps, with the time ``due`` at which each is first loaded.

    ``pages`` has one row of flags and ``fetched_at`` per page. A crawl is
    loaded when its first page without events lands, and again with every
    later page. So a page is due once that has happened and all pages up to
    it are there, all of them with events, unless an HTTP error has followed
    them by then. Crawls that have no page without events are due
    ``at_end``, with a null time.
    """
    upto = Window.partitionBy("crawl_id").orderBy("page_num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    good = F.col("has_events") & ~F.col("is_error")
    ends = pages.groupBy("crawl_id").agg(F.min(F.when(~F.col("has_events"), F.col("fetched_at"))).alias("ended"))
    walked = pages.where("page_num >= 0").select(
        "*", (F.count("*").over(upto) == F.col("page_num") + 1).alias("complete"), F.max("fetched_at").over(upto).alias("ready"),
        F.count_if(~good).over(upto).alias("stops")).where("complete and (stops = 0 or stops = 1 and is_error)")
    # An error voids the crawl only as its first stop.
    voided = walked.where("stops = 1").groupBy("crawl_id").agg(F.min("ready").alias("voided"))
    kept = walked.where("stops = 0").join(ends, "crawl_id").join(voided, "crawl_id", "left").withColumn(
        "due", F.when(F.col("ended").isNotNull(), F.greatest("ready", "ended")))
    in_time = F.col("voided").isNull() | F.coalesce(F.col("due") < F.col("voided"), F.lit(False))
    return kept.where(in_time & (F.col("due").isNotNull() | F.lit(at_end))).select(*PAGE_KEY, "batch_id", "landing", "due")


def _load_pages(spark: SparkSession, location: str, stored: W.Warehouse, n: int, loaded_at, at_end: bool) -> None:
    """Load the pages that are due and not loaded yet, in the order of their times and crawls, as batch ``2 n - 1``."""
    wh_dir, landed = os.path.join(location, "warehouse"), landings(spark, os.path.join(location, "landed"), n)
    loaded = W.of_committed_batches(spark, location, "loaded", LOADED, 2 * n - 2, commits_in=wh_dir)
    due = checkpoint(due_pages(current_pages(landed), at_end).join(loaded, PAGE_KEY, "left_anti"))
    # A sorted table's row numbers rise, so they stand for the order of loads.
    loads = checkpoint(due.select("due", "crawl_id").distinct().orderBy(F.col("due").asc_nulls_last(), "crawl_id")
                       .withColumn("load", F.monotonically_increasing_id()))
    kept = due.join(loads, [F.equal_null(due.due, loads.due), due.crawl_id == loads.crawl_id]).select("batch_id", "landing", "load")
    anchors = landed.join(kept, ["batch_id", "landing"]).select(F.col("load").alias("crawl_id"), "page_num", F.inline("anchors"))
    load = L.load_cards(X.events_of_anchors(anchors), W.read_warehouse(spark, wh_dir, base=stored, upto_batch=2 * n - 2), loaded_at)
    rejected = load.rejected.withColumnRenamed("crawl_id", "load").join(loads.select("load", "crawl_id"), "load").drop("load")
    _write_side(rejected, os.path.join(location, "rejected-cards"), 2 * n - 1)
    _write_side(due.select(*PAGE_KEY), os.path.join(location, "loaded"), 2 * n - 1)
    W.write_batch(spark, wh_dir, 2 * n - 1, load.changes())


def _waiting(spark: SparkSession, location: str, n: int) -> DataFrame:
    """Results that waited for their event after step ``n``."""
    rows = W.of_committed_batches(spark, location, "waiting", schemas.RACE_RESULTS, 2 * n, commits_in=os.path.join(location, "warehouse"))
    return rows.where(F.col("batch_id") == 2 * n).drop("batch_id")


def _load_results(spark: SparkSession, location: str, stored: W.Warehouse, n: int, landed: DataFrame | None) -> None:
    """Judge new and waiting results against the events stored by now, as batch ``2 n``; those without an event go on waiting."""
    wh_dir = os.path.join(location, "warehouse")
    # Nothing was judged or waits before the first step, so its rows need not be shuffled to find out.
    rows = landed if n == 1 and landed is not None else _waiting(spark, location, n - 1)
    if landed is not None and n > 1:
        seen = W.of_committed_batches(spark, location, "outcomes", JUDGED, 2 * n - 2, commits_in=wh_dir)
        rows = checkpoint(rows.unionByName(landed.join(seen.select("seq"), "seq", "left_anti")))
    load = R.load_results(rows, W.read_warehouse(spark, wh_dir, base=stored, upto_batch=2 * n - 1), order=["landed_at", "seq"], materialize=checkpoint)
    waits = F.col("outcome") == "unknown_event"
    _write_side(load.judged.where(waits).select(*schemas.RACE_RESULTS.names), os.path.join(location, "waiting"), 2 * n)
    _write_side(load.judged.where(~waits).select("seq", "outcome", "event_id"), os.path.join(location, "outcomes"), 2 * n)
    _write_side(load.rejected.where("reason <> 'unknown_event'"), os.path.join(location, "rejected-results"), 2 * n)
    W.write_batch(spark, wh_dir, 2 * n, {"category": load.category_new, "result": load.result_new})


def _next_step(spark: SparkSession, location: str) -> int:
    return (W.last_batch(spark, os.path.join(location, "warehouse")) or 0) // 2 + 1


def start_stream(spark: SparkSession, pages: str, results: str, stored: W.Warehouse, location: str, checkpoint_dir: str,
                 loaded_at=L.DEFAULT_LOADED_AT, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load the pages and results that land in two folders (or files); ``finish`` ends the input."""
    kinds = {"page": schemas.LISTING_PAGES, "result": schemas.RACE_RESULTS}

    def read(kind: str, source: str) -> DataFrame:
        rows = stream_reader(spark, source, kinds[kind], max_files_per_trigger)
        return rows.select(*[(F.struct("*") if k == kind else F.lit(None).cast(schema)).alias(k) for k, schema in kinds.items()])

    def on_batch(batch: DataFrame, _: int) -> None:
        n = _next_step(spark, location)
        land_pages(spark, os.path.join(location, "landed"), batch.where("page is not null").select("page.*"), n)
        _load_pages(spark, location, stored, n, loaded_at, at_end=False)
        _load_results(spark, location, stored, n, batch.where("result is not null").select("result.*"))

    return (read("page", pages).unionByName(read("result", results)).writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def finish(spark: SparkSession, location: str, stored: W.Warehouse, loaded_at=L.DEFAULT_LOADED_AT) -> None:
    """At the end of the input: load the crawls that never had a page without events, and the results that waited for them."""
    n = _next_step(spark, location)
    _load_pages(spark, location, stored, n, loaded_at, at_end=True)
    _load_results(spark, location, stored, n, None)


def outcomes(spark: SparkSession, location: str, stored: W.Warehouse) -> DataFrame:
    """Every result's outcome and, if it was added, the identity of its event and whether the stream added that event."""
    wh_dir = os.path.join(location, "warehouse")
    judged = W.of_committed_batches(spark, location, "outcomes", JUDGED, commits_in=wh_dir)
    event = W.read_warehouse(spark, wh_dir, base=stored).event.select(F.col("id").alias("event_id"), "hash_slug")
    before = stored.event.select("hash_slug").distinct().withColumn("before", F.lit(True))
    added = judged.where("outcome = 'inserted'").join(event, "event_id", "left").join(before, "hash_slug", "left").select(
        "seq", "outcome", "hash_slug", F.col("before").isNull().alias("is_new"))
    nothing = [F.lit(None).cast("string").alias("hash_slug"), F.lit(None).cast("boolean").alias("is_new")]
    waits = _waiting(spark, location, _next_step(spark, location) - 1).select("seq", F.lit("unknown_event").alias("outcome"), *nothing)
    return added.unionByName(judged.where("outcome <> 'inserted'").select("seq", "outcome", *nothing)).unionByName(waits)
