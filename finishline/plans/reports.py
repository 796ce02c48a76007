"""Report and audit jobs over the stored warehouse and card batches.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds the
landed tables (``wh_<table>.parquet`` for the stored warehouse,
``event_cards.parquet`` for a card batch).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.operators import audit as A
from finishline.operators import completion, conflicts, intake, listings, rankings
from finishline.operators import reports as R
from finishline.schemas import WAREHOUSE_TABLES
from finishline.session import run_dir
from finishline.plans.ingest import extract_events
from finishline.sources import warehouse as W
from finishline.sources.published import publish
from finishline.sources.tables import read_event_cards, read_listing_pages, read_table
from finishline.sources.warehouse import read_stored_tables


def _wh(spark: SparkSession, data_dir: str):
    return read_stored_tables(spark, data_dir)


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Stored tables as landed, without casts, so audits can see values that do not fit."""
    return {t: read_table(spark, data_dir, "wh_" + t) for t in WAREHOUSE_TABLES}


def event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.event_catalog(_wh(spark, data_dir))


def events_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.events_by_state_month(_wh(spark, data_dir))


def finishers_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.finishers_by_state_year(_wh(spark, data_dir))


def distance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distance_mix(_wh(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekday_profile(_wh(spark, data_dir))


def modality_result_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.modality_result_reconcile(_wh(spark, data_dir))


def category_podium(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_podium(_wh(spark, data_dir))


def category_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_time_stats(_wh(spark, data_dir))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.team_standings(_wh(spark, data_dir))


def event_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.event_result_summary(_wh(spark, data_dir))


def athlete_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.athlete_history(_wh(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_growth(_wh(spark, data_dir))


def approx_pace_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_pace_quantiles(_wh(spark, data_dir))


def approx_distinct_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_athletes(_wh(spark, data_dir))


def approx_events_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_events_per_crawl(read_event_cards(spark, data_dir))


def slug_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.slug_twins(read_event_cards(spark, data_dir), _wh(spark, data_dir).event)


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_columns(_raw_tables(spark, data_dir))


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_unique(_raw_tables(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_foreign_keys(_raw_tables(spark, data_dir))


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the violation report as a table and returns it."""
    out = os.path.join(run_dir(spark, "audit"), "violations")
    A.audit_warehouse(_raw_tables(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _raw_tables(spark, data_dir)
    return A.audit_summary(A.audit_warehouse(tables), tables)


def season_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.season_ranking(_wh(spark, data_dir))


def record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.record_progression(_wh(spark, data_dir))


def course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.course_difficulty(_wh(spark, data_dir))


def result_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicts.result_order_conflicts(_wh(spark, data_dir).result)


def event_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.event_listing_history(extract_events(spark, data_dir), read_listing_pages(spark, data_dir))


def stale_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.stale_event_report(read_event_cards(spark, data_dir), _wh(spark, data_dir))


def complete_stored_events(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Writes the five tables of events with their gaps filled under ``location`` and returns the events that changed."""
    out = location or run_dir(spark, "completed")
    done = completion.complete_stored_events(read_event_cards(spark, data_dir), _wh(spark, data_dir))
    W.write_batch(spark, out, 0, {t: done.warehouse.table(t) for t in ("state", "city", "date", "event", "modality")})
    return R.event_catalog(W.read_warehouse(spark, out)).join(done.filled, "event_id").select(
        "event_id", "filled", "name", "city", "abbreviation", "event_date", "finishers")


def publish_results(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Writes all stored results as files by year and state under ``location`` and returns what they hold."""
    place = {"event_year": F.year("event_date"), "event_state": F.col("abbreviation")}
    return publish(R.flat_results(_wh(spark, data_dir)), location or run_dir(spark, "published"), place)


def create_warehouse(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Creates the seven tables under ``location``, fills them from the stored snapshot and returns the refused rows.

    Doing it again in the same place leaves the same tables.
    """
    out = location or run_dir(spark, "created")
    W.create_tables(spark, out)
    taken, refused = intake.take_in(_raw_tables(spark, data_dir))
    refused.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_name").parquet(os.path.join(out, "refused"))
    W.write_batch(spark, out, 1, taken)
    return spark.read.schema(refused.schema).parquet(os.path.join(out, "refused")).select(*refused.columns)
