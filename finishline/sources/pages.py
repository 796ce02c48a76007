"""Landed listing responses: one row per crawl page.

A crawler lands each fetched listing response as a row
``(crawl_id, page_num, url, status, fetched_at, html)``. The same page may
land more than once; the earliest fetch is the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finishline.schemas import PAGE_KEY

#: Keys of repeated pages are hashed to so many slots. All slots are a few MB, whatever the input, so they can be broadcast.
SLOTS = 1 << 20


def url_page_number(url) -> F.Column:
    """Integer value of the URL's ``page`` query parameter, NULL if absent or not an integer."""
    raw = F.try_parse_url(url, F.lit("QUERY"), F.lit("page"))
    return F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("int"))


def scan_landed_pages(pages: DataFrame) -> DataFrame:
    """Collapse repeated landings to one row per (crawl_id, page_num).

    Of the rows for a page, keep the earliest ``fetched_at`` (ties: smallest
    status, then html with NULLs last, then url). Nothing else is dropped,
    whatever the status.

    Landings are counted on the page key alone. Only pages that landed more
    than once, and the few that share a slot with one, are shuffled with
    their HTML to be compared; all others come straight from the scan.
    """
    slot = F.pmod(F.xxhash64(*PAGE_KEY), F.lit(SLOTS)).alias("_slot")
    repeated = pages.groupBy(*PAGE_KEY).count().filter(F.col("count") > 1)
    slots = F.broadcast(repeated.select(slot).distinct())
    landed = pages.select("*", slot)
    w = Window.partitionBy(*PAGE_KEY).orderBy(
        F.col("fetched_at").asc(), F.col("status").asc(), F.col("html").asc_nulls_last(),
        F.col("url").asc())
    first = (landed.join(slots, "_slot", "left_semi")
             .withColumn("_rn", F.row_number().over(w))
             .filter(F.col("_rn") == 1).drop("_rn"))
    return (landed.join(slots, "_slot", "left_anti").unionByName(first)
            .select("crawl_id", "page_num", "url",
                    url_page_number(F.col("url")).alias("url_page"),
                    "status", "fetched_at", "html"))


def spread_for_parsing(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """Deal ``pages`` out over all cores if the files of ``landed`` are too few to keep them busy.

    Parsing costs far more than reading, so a small input in one file would
    be parsed by one task. Inputs of many files stay as they are scanned.
    """
    cores = landed.sparkSession.sparkContext.defaultParallelism
    return pages if landed.rdd.getNumPartitions() >= cores else pages.repartition(4 * cores, *PAGE_KEY)
