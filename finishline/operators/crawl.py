"""Crawl cut-off over landed listing pages.

A crawl walks its pages in order and stops at the first page that did not
land (a gap below the last landed page), answered with an HTTP error
(status 400-599), or holds no event link. Pages after the stop are ignored
even if they hold events.

Two walks exist. The bounded crawl starts at page 1, keeps the pages before
the stop and reads at most ``max_pages``. The full crawl starts at page 0 and
has no error handling, so an HTTP error before the first page without
events voids the whole crawl.

Everything is expressed as per-crawl aggregates (partial aggregation absorbs
a crawl with a huge number of pages) and one anti-join on the unique
(crawl_id, page_num) key to find gaps; the per-crawl stop table has one row
per crawl and is joined back (AQE broadcasts it when its measured size is
small, and shuffles otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.schemas import EVENT_LINK_MARKER


def has_events(html) -> F.Column:
    """The plain-text page test: raw HTML contains ``href="/evento/``; NULL html fails."""
    return F.coalesce(F.col(html).contains(EVENT_LINK_MARKER), F.lit(False))


def http_error(status) -> F.Column:
    return F.coalesce(F.col(status).between(400, 599), F.lit(False))


def pages_with_events(pages: DataFrame) -> DataFrame:
    """Keep pages whose raw HTML contains an event link (status plays no part)."""
    return pages.filter(has_events("html"))


def page_flags(pages: DataFrame) -> DataFrame:
    """Page metadata for the walk: the key, the error flag and the event test (no html).

    This is all a walk needs, so jobs compute it once per page table and
    materialise it (one small row per page) instead of re-reading the HTML
    for every use.
    """
    if "is_error" in pages.columns:
        return pages
    return pages.select("crawl_id", "page_num",
                        http_error("status").alias("is_error"),
                        has_events("html").alias("has_events"))


def crawl_walk(pages: DataFrame, start: int) -> DataFrame:
    """Per crawl, where a walk from page ``start`` stops and why.

    ``pages`` are scanned pages or their ``page_flags``. Columns: crawl_id,
    stop_page (NULL: no stop), stop_reason ('missing_page', 'http_error' or
    'no_events', checked in that order).
    """
    flags = page_flags(pages)
    per_crawl = flags.groupBy("crawl_id").agg(F.max("page_num").alias("max_page"))
    walked = flags.filter(F.col("page_num") >= start)
    bad = walked.groupBy("crawl_id").agg(
        F.min(F.when(F.col("is_error") | ~F.col("has_events"), F.col("page_num"))).alias("bad_min"),
        F.min(F.when(F.col("is_error"), F.col("page_num"))).alias("err_min"))
    present = walked.select("crawl_id", "page_num")
    candidates = (present.select("crawl_id", (F.col("page_num") + 1).alias("n"))
                  .unionByName(per_crawl.select("crawl_id", F.lit(start).alias("n"))))
    gaps = (candidates
            .join(present, (candidates.crawl_id == present.crawl_id) & (candidates.n == present.page_num),
                  "left_anti")
            .join(per_crawl, "crawl_id")
            .filter(F.col("n") < F.col("max_page"))
            .groupBy("crawl_id").agg(F.min("n").alias("miss_min")))
    walk = (per_crawl.select("crawl_id")
            .join(bad, "crawl_id", "left")
            .join(gaps, "crawl_id", "left")
            .withColumn("stop_page", F.least("miss_min", "bad_min")))
    reason = (F.when(F.col("stop_page").isNull(), F.lit(None).cast("string"))
              .when(F.col("stop_page") == F.col("miss_min"), F.lit("missing_page"))
              .when(F.col("stop_page") == F.col("err_min"), F.lit("http_error"))
              .otherwise(F.lit("no_events")))
    return walk.select("crawl_id", F.col("stop_page").cast("int"), reason.alias("stop_reason"))


def _kept(pages: DataFrame, walk: DataFrame, start: int, max_pages: int | None,
          void_on_error: bool) -> DataFrame:
    cond = (F.col("page_num") >= start) & (
        F.col("stop_page").isNull() | (F.col("page_num") < F.col("stop_page")))
    if max_pages is not None:
        cond = cond & (F.col("page_num") <= max_pages)
    if void_on_error:
        cond = cond & F.coalesce(F.col("stop_reason") != F.lit("http_error"), F.lit(True))
    return pages.join(walk, "crawl_id").filter(cond).drop("stop_page", "stop_reason")


def crawl_bounded(pages: DataFrame, max_pages: int | None = 2, flags: DataFrame | None = None) -> DataFrame:
    """Per crawl, pages 1..min(max_pages, stop-1); ``max_pages=None`` is unlimited.

    Pages above ``max_pages`` can neither be kept nor move a stop below it,
    so the bound is applied first; it reaches the Parquet scan as a pushed
    filter on ``page_num``. ``flags`` (optional) are precomputed
    ``page_flags`` of ``pages``.
    """
    flags = page_flags(pages) if flags is None else flags
    if max_pages is not None:
        pages = pages.filter(F.col("page_num") <= max_pages)
        flags = flags.filter(F.col("page_num") <= max_pages)
    return _kept(pages, crawl_walk(flags, 1), 1, max_pages, void_on_error=False)


def crawl_full(pages: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """Per crawl, pages 0..stop-1; an HTTP error at the stop voids the crawl."""
    flags = page_flags(pages) if flags is None else flags
    return _kept(pages, crawl_walk(flags, 0), 0, None, void_on_error=True)


def crawl_progress(kept_pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Events per kept page and their running total within the crawl.

    ``cards`` are the deduplicated cards of those pages. The running sum is a
    window over one small row per page.
    """
    from pyspark.sql import Window

    counts = cards.groupBy("crawl_id", "page_num").agg(F.count(F.lit(1)).alias("events"))
    per_page = (kept_pages.select("crawl_id", "page_num")
                .join(counts, ["crawl_id", "page_num"], "left")
                .withColumn("events", F.coalesce(F.col("events"), F.lit(0)).cast("bigint")))
    w = (Window.partitionBy("crawl_id").orderBy("page_num")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_page.withColumn("running_total", F.sum("events").over(w).cast("bigint"))


def crawl_stop_report(landed: DataFrame, pages: DataFrame) -> DataFrame:
    """Per crawl: pages landed, where and why the bounded walk stops, pages each mode keeps, repeats.

    ``landed`` are the raw landed rows (with repeats), ``pages`` the scanned
    one-row-per-page table or its ``page_flags``; only the flags are read.
    """
    flags = page_flags(pages)
    counts = landed.groupBy("crawl_id").agg(
        F.countDistinct("page_num").alias("pages_landed"),
        F.count(F.lit(1)).alias("rows"))
    walk = crawl_walk(flags, 1)
    bounded = (crawl_bounded(flags, None, flags).groupBy("crawl_id")
               .agg(F.count(F.lit(1)).alias("bounded_pages")))
    full = crawl_full(flags, flags).groupBy("crawl_id").agg(F.count(F.lit(1)).alias("full_pages"))
    return (counts.join(walk, "crawl_id", "left")
            .join(bounded, "crawl_id", "left")
            .join(full, "crawl_id", "left")
            .select("crawl_id",
                    F.col("pages_landed").cast("bigint"),
                    "stop_page", "stop_reason",
                    F.coalesce("bounded_pages", F.lit(0)).cast("bigint").alias("bounded_pages"),
                    F.coalesce("full_pages", F.lit(0)).cast("bigint").alias("full_pages"),
                    (F.col("rows") - F.col("pages_landed")).cast("bigint").alias("repeats")))
