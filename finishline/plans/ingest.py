"""Jobs of the ingestion flow over a folder of landed tables.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds the landed
tables as ``<name>.parquet`` (``listing_pages``, ``event_cards``, the stored
warehouse ``wh_<table>``). Jobs that load write their batch under a fresh
folder of the session's work folder and return a report read back from
what they wrote, so the report and the tables come from one computation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.operators import cards as X
from finishline.operators import crawl as P
from finishline.operators import load as L
from finishline.operators import validate as V
from finishline.schemas import CARD_KEY, DEFAULT_BASE_URL, PAGE_KEY
from finishline.session import checkpoint, run_dir
from finishline.sources import warehouse as W
from finishline.sources.pages import scan_landed_pages, spread_for_parsing
from finishline.sources.tables import read_event_cards, read_listing_pages

LOAD_REPORT = ["crawl_id", "page_num", "card_pos", "slug", "hash_slug", "outcome", "modalities_written"]


# -- pages -------------------------------------------------------------------

def landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per crawl page, repeats collapsed."""
    return scan_landed_pages(read_listing_pages(spark, data_dir))


def landed_flags(pages: DataFrame) -> DataFrame:
    """The walk's per-page flags, computed once and checkpointed (one small row per page)."""
    return checkpoint(P.page_flags(pages))


def pages_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pages_with_events(landed_pages(spark, data_dir)).select(*PAGE_KEY)


def crawl_bounded(spark: SparkSession, data_dir: str, max_pages: int | None = 2) -> DataFrame:
    flags = landed_flags(landed_pages(spark, data_dir))
    return P.crawl_bounded(flags, max_pages, flags).select(*PAGE_KEY)


def crawl_full(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = landed_flags(landed_pages(spark, data_dir))
    return P.crawl_full(flags, flags).select(*PAGE_KEY)


def kept_pages(landed: DataFrame, cut) -> DataFrame:
    """Collapse repeats and cut each crawl: one row per kept page, ready to be parsed.

    ``cut(pages, flags)`` is a crawl cut-off (``crawl_bounded`` or
    ``crawl_full``). The walk reads small checkpointed page flags only.
    """
    pages = scan_landed_pages(landed)
    return spread_for_parsing(cut(pages, landed_flags(pages)), landed)


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_listing_pages(spark, data_dir)
    pages = scan_landed_pages(landed)
    flags = landed_flags(pages)
    kept = spread_for_parsing(P.crawl_bounded(pages, None, flags), landed)
    cards = X.dedup_page_links(X.page_anchors(kept))
    return P.crawl_progress(P.crawl_bounded(flags, None, flags), cards)


def crawl_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_listing_pages(spark, data_dir)
    return P.crawl_stop_report(landed, landed_flags(scan_landed_pages(landed)))


# -- cards -------------------------------------------------------------------

def _pages_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_listing_pages(spark, data_dir)
    return spread_for_parsing(scan_landed_pages(landed), landed)


def explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.explode_cards(_pages_to_parse(spark, data_dir), DEFAULT_BASE_URL)


def _kept_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.dedup_page_links(X.page_anchors(_pages_to_parse(spark, data_dir), DEFAULT_BASE_URL))


def dedup_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_anchors(spark, data_dir).select(*CARD_KEY, "url")


def card_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_anchors(spark, data_dir).select(*CARD_KEY, X.card_slug("href").alias("slug"))


def card_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_anchors(spark, data_dir).select(*CARD_KEY, X.card_name("name_text").alias("name"))


def card_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    d = X.card_date_columns()
    return _kept_anchors(spark, data_dir).select(
        *CARD_KEY, *[d[k].alias(k) for k in ["year", "day", "month", "month_abbr", "date"]])


def card_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    d = X.card_location_columns()
    return _kept_anchors(spark, data_dir).select(*CARD_KEY, d["city"].alias("city"), d["state"].alias("state"))


def card_finishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_anchors(spark, data_dir).select(*CARD_KEY, X.card_total_finishers().alias("total_finishers"))


def card_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    d = X.card_distance_columns()
    return _kept_anchors(spark, data_dir).select(
        *CARD_KEY, d["distances"].alias("distances"), d["finishers"].alias("finishers"))


def extract_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_events(_pages_to_parse(spark, data_dir), DEFAULT_BASE_URL)


def card_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.card_field_profile(read_event_cards(spark, data_dir))


def reconcile_card_finishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.reconcile_card_finishers(read_event_cards(spark, data_dir))


# -- validation --------------------------------------------------------------

def _stored(spark: SparkSession, data_dir: str) -> W.Warehouse:
    return W.read_stored_tables(spark, data_dir)


def hash_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.hash_slugs(read_event_cards(spark, data_dir))


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.new_events(read_event_cards(spark, data_dir), _stored(spark, data_dir).event)


def standardize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.standardize_locations(read_event_cards(spark, data_dir))


def validate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.validate_dates(read_event_cards(spark, data_dir))


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes valid and rejected cards apart, then reports every card's reason."""
    valid, rejected = V.split_quarantine(read_event_cards(spark, data_dir))
    out = run_dir(spark, "quarantine")
    valid.write.mode("overwrite").parquet(os.path.join(out, "valid"))
    rejected.write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    both = (spark.read.parquet(os.path.join(out, "valid"))
            .unionByName(spark.read.parquet(os.path.join(out, "rejected"))))
    return both.select(*CARD_KEY, "reason")


def first_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.first_valid_events(read_event_cards(spark, data_dir), _stored(spark, data_dir).event)


def resolve_unknown_states(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _stored(spark, data_dir)
    return V.resolve_unknown_states(read_event_cards(spark, data_dir), wh.state, wh.event)


# -- loading -----------------------------------------------------------------

def run_card_load(spark: SparkSession, cards: DataFrame, stored: W.Warehouse, name: str,
                  loaded_at=L.DEFAULT_LOADED_AT) -> tuple[L.CardLoad, str]:
    """Load ``cards`` against ``stored``; write the batch, its rejects and outcomes under a new folder."""
    load = L.load_cards(cards, stored, loaded_at, materialize=checkpoint)
    out = run_dir(spark, name)
    wh_dir = os.path.join(out, "warehouse")
    W.write_batch(spark, wh_dir, 1, load.changes())
    load.rejected.write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    load.outcomes.write.mode("overwrite").parquet(os.path.join(out, "outcomes"))
    return load, out


def _event_card_load(spark: SparkSession, data_dir: str, name: str) -> tuple[L.CardLoad, str]:
    return run_card_load(spark, read_event_cards(spark, data_dir), _stored(spark, data_dir), name)


def load_card_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out = _event_card_load(spark, data_dir, "card-batch")
    return spark.read.parquet(os.path.join(out, "outcomes")).select(*CARD_KEY, "hash_slug", "outcome",
                                                                    "modalities_written")


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_card_batch(spark, data_dir)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out = _event_card_load(spark, data_dir, "card-summary")
    return L.load_summary(spark.read.parquet(os.path.join(out, "outcomes")))


def _written(spark: SparkSession, out: str, stored: W.Warehouse) -> W.Warehouse:
    return W.read_warehouse(spark, os.path.join(out, "warehouse"), base=stored)


def upsert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    _, out = run_card_load(spark, read_event_cards(spark, data_dir), stored, "states")
    return _written(spark, out, stored).state


def upsert_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    _, out = run_card_load(spark, read_event_cards(spark, data_dir), stored, "cities")
    wh = _written(spark, out, stored)
    new = W.batch_rows(spark, os.path.join(out, "warehouse"), "city", 1)
    return (new.join(wh.state.select(F.col("id").alias("state_id"), "abbreviation"), "state_id")
            .select("name", "abbreviation"))


def upsert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    load, out = run_card_load(spark, read_event_cards(spark, data_dir), stored, "dates")
    written = W.batch_rows(spark, os.path.join(out, "warehouse"), "date", 1)
    known = stored.date.select("date").distinct().withColumn("_known", F.lit(True))
    return (written.join(known, "date", "left")
            .select("date", "day", "month", "year", "day_of_week", "is_holiday",
                    F.col("_known").isNull().alias("is_new")))


def build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    _, out = run_card_load(spark, read_event_cards(spark, data_dir), stored, "events")
    wh = _written(spark, out, stored)
    ev = W.batch_rows(spark, os.path.join(out, "warehouse"), "event", 1)
    city = wh.city.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"), "state_id")
    state = wh.state.select(F.col("id").alias("state_id"), "abbreviation")
    date = wh.date.select(F.col("id").alias("date_id"), F.col("date").alias("event_date"))
    return (ev.join(city, "city_id", "left").join(state, "state_id", "left").join(date, "date_id", "left")
            .select("hash_slug", "slug", "name", "city_name", "abbreviation", "event_date", "created_at"))


def build_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    _, out = run_card_load(spark, read_event_cards(spark, data_dir), stored, "modalities")
    mod = W.batch_rows(spark, os.path.join(out, "warehouse"), "modality", 1)
    ev = W.batch_rows(spark, os.path.join(out, "warehouse"), "event", 1)
    return (mod.join(ev.select(F.col("id").alias("event_id"), "hash_slug"), "event_id")
            .select("hash_slug", "distance", "finishers"))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    _, out = run_card_load(spark, read_event_cards(spark, data_dir), stored, "ids")
    ev = W.batch_rows(spark, os.path.join(out, "warehouse"), "event", 1)
    return ev.select("hash_slug", "id")


def unknown_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    return L.unknown_state_report(L.load_cards(read_event_cards(spark, data_dir), stored).judged)


def load_batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cards crawl by crawl, each batch against what the earlier ones left.

    Loading batch after batch in crawl order gives every card the outcome it
    gets in one ordered pass over all batches (cards are ordered by crawl
    first), so the outcomes are computed in one distributed pass and each
    batch's rows are written to that batch's own partition; the warehouse
    after batch ``k`` is the stored tables plus batches up to ``k``.
    """
    stored = _stored(spark, data_dir)
    cards = read_event_cards(spark, data_dir)
    load = L.load_cards(cards, stored, materialize=checkpoint)
    out = run_dir(spark, "batches")
    wh_dir = os.path.join(out, "warehouse")
    crawl_of = load.accepted.select("hash_slug", "crawl_id", "abbreviation", "city_name", "event_date")
    first_state = crawl_of.groupBy("abbreviation").agg(F.min("crawl_id").alias("batch"))
    first_city = crawl_of.groupBy("city_name", "abbreviation").agg(F.min("crawl_id").alias("batch"))
    first_date = crawl_of.groupBy(F.col("event_date").alias("date")).agg(F.min("crawl_id").alias("batch"))
    ev_batch = crawl_of.select("hash_slug", F.col("crawl_id").alias("batch"))
    changes = {
        "state": load.state_changes.join(first_state, "abbreviation"),
        "city": load.city_new.join(first_city.select(F.col("city_name").alias("name"), F.col("abbreviation").alias("state"), "batch"),
                                   ["name", "state"]),
        "date": load.dates.join(first_date, "date"),
        "event": load.event_new.join(ev_batch, "hash_slug"),
        "modality": load.modality_new.join(ev_batch, "hash_slug"),
    }
    W.write_batches(spark, wh_dir, changes, cards.select("crawl_id"), batch_col="batch")
    load.outcomes.write.mode("overwrite").parquet(os.path.join(out, "outcomes"))
    outcomes = spark.read.parquet(os.path.join(out, "outcomes"))
    per = outcomes.groupBy("crawl_id").agg(
        F.count_if(F.col("outcome") == "inserted").cast("bigint").alias("inserted"),
        F.count_if(F.col("outcome") != "inserted").cast("bigint").alias("skipped"))
    from pyspark.sql import Window
    stored_events = stored.event.agg(F.count(F.lit(1))).scalar()
    w = Window.orderBy("crawl_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("events_total", (stored_events + F.sum("inserted").over(w)).cast("bigint"))


# -- whole flows over landed pages --------------------------------------------

def _ingest(spark: SparkSession, data_dir: str, kept: DataFrame, name: str) -> DataFrame:
    # The load checkpoints the labelled cards first, so pages are parsed once.
    cards = X.extract_events(kept, DEFAULT_BASE_URL)
    _, out = run_card_load(spark, cards, _stored(spark, data_dir), name)
    return spark.read.parquet(os.path.join(out, "outcomes")).select(*LOAD_REPORT)


def _bounded_pages(spark: SparkSession, data_dir: str, max_pages: int) -> DataFrame:
    landed = read_listing_pages(spark, data_dir).filter(F.col("page_num") <= max_pages)
    return kept_pages(landed, lambda p, f: P.crawl_bounded(p, max_pages, f))


def ingest_bounded_crawl(spark: SparkSession, data_dir: str, max_pages: int = 2) -> DataFrame:
    """Per crawl pages 1..2 before any stop, extracted and loaded; one outcome per card."""
    return _ingest(spark, data_dir, _bounded_pages(spark, data_dir, max_pages), "bounded")


def ingest_full_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl pages 0.. up to the first page without events; errors void a crawl."""
    kept = kept_pages(read_listing_pages(spark, data_dir), lambda p, f: P.crawl_full(p, f))
    return _ingest(spark, data_dir, kept, "full")


def preview_first_cards(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    kept = _bounded_pages(spark, data_dir, 2)
    return L.preview_events(X.extract_events(kept, DEFAULT_BASE_URL), n)
