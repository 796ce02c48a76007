"""Jobs that build the warehouse in several steps, each from what the one before has committed.

Each takes ``(spark, data_dir)`` and, to go on with an earlier run, the
``location`` that it wrote to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.functions import text as tx
from finishline.operators import cards as X
from finishline.operators import crawl as P
from finishline.operators import load as L
from finishline.operators import results as R
from finishline.plans.ingest import kept_pages
from finishline.schemas import CARD_KEY, PAGE_KEY
from finishline.session import checkpoint, run_dir
from finishline.sources import warehouse as W
from finishline.sources.page_store import cards_of_pages, crawled_pages, land_pages, landings
from finishline.sources.tables import read_listing_pages, read_race_results


def _keep(df: DataFrame, path: str, batch_id: int) -> None:
    """Write what a batch has to say besides its tables, in place of an interrupted attempt."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


# -- pages, then results ------------------------------------------------------

def ingest_pages_and_results(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Load the crawled events, then the athlete results against the tables with these events.

    Returns, for each stored event that was added or that results name: its
    new distances and how many of its results were added and skipped. Every
    step is a batch of its own, so the job can be repeated as a whole: what
    is stored by then, by an earlier run too, is not added again.
    """
    out, stored = location or run_dir(spark, "pages-and-results"), W.read_stored_tables(spark, data_dir)
    wh_dir = os.path.join(out, "warehouse")
    n = (W.last_batch(spark, wh_dir) or 0) + 1
    cards = X.extract_events(kept_pages(read_listing_pages(spark, data_dir), P.crawl_full))
    added = L.load_cards(cards, W.read_warehouse(spark, wh_dir, base=stored))
    _keep(added.rejected, os.path.join(out, "rejected-cards"), n)
    W.write_batch(spark, wh_dir, n, added.changes())

    wh = W.read_warehouse(spark, wh_dir, base=stored)
    load = R.load_results(read_race_results(spark, data_dir), wh, materialize=checkpoint)
    _keep(load.rejected, os.path.join(out, "rejected-results"), n + 1)
    W.write_batch(spark, wh_dir, n + 1, {"category": load.category_new, "result": load.result_new})
    return checkpoint(event_changes(wh.event, added, load))


def event_changes(event: DataFrame, added: L.CardLoad, load: R.ResultLoad) -> DataFrame:
    """What a card load and a result load changed, by event."""
    new = added.event_new.select("hash_slug", F.lit(True).alias("is_new"))
    distances = added.modality_new.groupBy("hash_slug").agg(F.count("*").alias("modalities_added"))
    results = (load.judged.groupBy(tx.slug_hash("slug").alias("hash_slug"))
               .agg(F.count_if(F.col("outcome") == "inserted").alias("results_added"), F.count_if(F.col("outcome") != "inserted").alias("results_skipped"))
               .join(event.select("hash_slug").distinct(), "hash_slug", "left_semi"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("modalities_added", "results_added", "results_skipped")]
    return (new.join(results, "hash_slug", "full").join(distances, "hash_slug", "left")
            .select("hash_slug", F.coalesce("is_new", F.lit(False)).alias("is_new"), *counts))


# -- month after month --------------------------------------------------------

def _cards_to_judge(spark: SparkSession, location: str, n: int, finished_only: bool) -> DataFrame:
    """The cards of pages that run ``n`` is the first to take, and those of earlier ones that may fare better now."""
    wh_dir, landed = os.path.join(location, "warehouse"), landings(spark, os.path.join(location, "landed"), n)
    kept = checkpoint(crawled_pages(landed, finished_only))
    taken = W.of_committed_batches(spark, location, "taken", kept.select(*PAGE_KEY).schema, n - 1, commits_in=wh_dir)
    fresh = checkpoint(kept.join(taken, PAGE_KEY, "left_anti"))
    _keep(fresh.select(*PAGE_KEY), os.path.join(location, "taken"), n)
    cards = cards_of_pages(landed, fresh)
    failed = W.of_committed_batches(spark, location, "rejected", cards.withColumn("outcome", F.lit("")).schema, n - 1, commits_in=wh_dir)
    again = failed.where((F.col("batch_id") == n - 1) & (F.col("outcome") == "state_name_conflict")).join(kept, PAGE_KEY, "left_semi")
    return cards.unionByName(again.select(*cards.columns))


def run_next_month(spark: SparkSession, data_dir: str, location: str, loaded_at=L.DEFAULT_LOADED_AT) -> bool:
    """Load the first calendar month of landed pages that ``location`` doesn't hold yet; False if it holds all.

    A run parses the pages of its month. It judges all crawls landed by then
    that have a page without events, late pages included, against the tables
    that the runs before left; the last month's run takes the others too. A
    run counts once its tables are committed. One that was interrupted is
    done again in its place.

    A card is judged once: it is stored by then, or repeats a stored event, or
    has a fault that stays. Only cards that lost the placeholder state name
    are judged again, as another code may own that name by the next run.
    """
    pages = read_listing_pages(spark, data_dir).withColumn("month", F.trunc("fetched_at", "month"))
    months = [r.month for r in pages.select("month").distinct().orderBy("month").toLocalIterator()]
    wh_dir, landed = os.path.join(location, "warehouse"), os.path.join(location, "landed")
    n = (W.last_batch(spark, wh_dir) or 0) + 1
    if n > len(months):
        return False
    month = months[n - 1]
    land_pages(spark, landed, pages.where((F.col("fetched_at") >= F.lit(month)) & (F.col("month") == F.lit(month))).drop("month"), n)
    wh = W.read_warehouse(spark, wh_dir, base=W.read_stored_tables(spark, data_dir))
    load = L.load_cards(_cards_to_judge(spark, location, n, finished_only=n < len(months)), wh, loaded_at)
    _keep(load.rejected, os.path.join(location, "rejected"), n)
    _keep(load.accepted.select("hash_slug", F.lit(month).alias("run_month"), *CARD_KEY), os.path.join(location, "inserted"), n)
    W.write_batch(spark, wh_dir, n, load.changes())
    return True


def ingest_monthly_runs(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Run every month that is due and return each event added by any run, with its month and card."""
    location = location or run_dir(spark, "monthly")
    while run_next_month(spark, data_dir, location):
        pass
    schema = "hash_slug string, run_month date, crawl_id bigint, page_num int, card_pos int"
    inserted = W.of_committed_batches(spark, location, "inserted", spark.createDataFrame([], schema).schema, commits_in=os.path.join(location, "warehouse"))
    return inserted.drop("batch_id")
