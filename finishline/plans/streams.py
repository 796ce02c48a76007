"""Streaming jobs over a folder of landed tables.

Each job streams one landed table into a fresh folder under the session's
work folder (checkpoint, warehouse batches, outcomes), runs until the
available input is consumed, and returns the final result read back from
what the stream committed. Restarting a job on the same folders resumes
from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from finishline.session import run_dir
from finishline.sources import warehouse as W
from finishline.sources.tables import table_path
from finishline.streaming import loaders as S
from finishline.streaming import pages_and_results as PR


def stream_card_outcomes(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Cards per crawl and outcome. ``location`` is the folder of an earlier run, to go on from its checkpoint."""
    out = location or run_dir(spark, "card-stream")
    q = S.start_card_stream(spark, table_path(data_dir, "event_cards"), W.read_stored_tables(spark, data_dir),
                            out, os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return S.card_outcome_counts(S.card_stream_outcomes(spark, out))


def stream_ingest_pages(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The outcome of every card of the landed pages. ``location``: as above."""
    out = location or run_dir(spark, "page-stream")
    stored = W.read_stored_tables(spark, data_dir)
    q = S.start_page_stream(spark, table_path(data_dir, "listing_pages"), stored, out, os.path.join(out, "checkpoint"))
    q.awaitTermination()
    S.load_landed_pages(spark, out, stored)
    return S.page_stream_outcomes(spark, out)


def stream_load_results(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The outcome of every athlete result. ``location``: as above."""
    out = location or run_dir(spark, "result-stream")
    q = S.start_result_stream(spark, table_path(data_dir, "race_results"), W.read_stored_tables(spark, data_dir),
                              out, os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return S.result_stream_outcomes(spark, out)


def stream_pages_and_results(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The outcome and event of every athlete result, loaded side by side with the pages that add events. ``location``: as above."""
    out = location or run_dir(spark, "pages-and-results-stream")
    stored = W.read_stored_tables(spark, data_dir)
    q = PR.start_stream(spark, table_path(data_dir, "listing_pages"), table_path(data_dir, "race_results"), stored, out, os.path.join(out, "checkpoint"))
    q.awaitTermination()
    PR.finish(spark, out, stored)
    return PR.outcomes(spark, out, stored)
