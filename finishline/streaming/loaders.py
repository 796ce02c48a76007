"""Streams that load landed cards, pages and athlete results as they arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from finishline import schemas
from finishline.operators import load as L
from finishline.operators import results as R
from finishline.schemas import CARD_KEY
from finishline.session import checkpoint
from finishline.sources import warehouse as W
from finishline.sources.page_store import crawled_cards, has_unfinished_crawls, land_pages, landings

OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("slug", T.StringType()),
    T.StructField("hash_slug", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("modalities_written", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])


def _write_side(df: DataFrame, path: str, batch: int) -> None:
    (df.withColumn("batch_id", F.lit(batch).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def stream_reader(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None):
    """A file-stream reader of ``source``: a folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        return reader.option("pathGlobFilter", os.path.basename(source)).parquet(os.path.dirname(source))
    return reader.parquet(source)


def _seen(spark: SparkSession, location: str, schema: T.StructType, upto_batch: int | None = None) -> DataFrame:
    """Outcomes that batches wrote to ``location`` before they committed to its warehouse."""
    return W.of_committed_batches(spark, location, "outcomes", schema, upto_batch, commits_in=os.path.join(location, "warehouse"))


# -- cards ---------------------------------------------------------------------

def start_card_stream(spark: SparkSession, source: str, stored: W.Warehouse, location: str,
                      checkpoint_dir: str, loaded_at=L.DEFAULT_LOADED_AT,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load landed event cards as they arrive; outcomes per card go to ``location/outcomes``."""
    wh_dir = os.path.join(location, "warehouse")
    out_dir = os.path.join(location, "outcomes")
    reader = stream_reader(spark, source, schemas.EVENT_CARDS, max_files_per_trigger)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        b = batch_id + 1
        seen = _seen(spark, location, OUTCOME_SCHEMA, b - 1).select("seq")
        fresh = batch.join(seen, "seq", "left_anti")
        wh = W.read_warehouse(spark, wh_dir, base=stored, upto_batch=b - 1)
        load = L.load_cards(fresh, wh, loaded_at, materialize=checkpoint)
        _write_side(load.outcomes.select(*[f.name for f in OUTCOME_SCHEMA.fields if f.name != "batch_id"]),
                    out_dir, b)
        W.write_batch(spark, wh_dir, b, load.changes())

    return (reader.writeStream.foreachBatch(load_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def card_stream_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every card the stream has committed."""
    return _seen(spark, location, OUTCOME_SCHEMA)


def card_outcome_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("crawl_id", "outcome").agg(F.count(F.lit(1)).cast("bigint").alias("cards"))


# -- pages ---------------------------------------------------------------------

#: Natural keys of the rows that a card load adds. A key keeps its id in every later load.
ID_KEYS = {"state": ["abbreviation"], "city": ["city_name", "abbreviation"], "date": ["date"], "event": ["hash_slug"],
           "modality": ["hash_slug", "distance"]}
_KEY_TYPES = {"date": T.DateType(), "distance": T.IntegerType()}


def _ids_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(k, _KEY_TYPES.get(k, T.StringType())) for k in ID_KEYS[table]] + [T.StructField("id", T.LongType())])


def start_page_stream(spark: SparkSession, source: str, stored: W.Warehouse, location: str, checkpoint_dir: str,
                      loaded_at=L.DEFAULT_LOADED_AT, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land and parse listing pages as they arrive, and load every crawl whose page without events has landed.

    Crawls that still lack one are loaded by ``load_landed_pages``, to be
    called at the end of the input.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land_pages(spark, os.path.join(location, "landed"), batch, batch_id + 1)
        load_landed_pages(spark, location, stored, loaded_at, finished_only=True)

    return (stream_reader(spark, source, schemas.LISTING_PAGES, max_files_per_trigger).writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def load_landed_pages(spark: SparkSession, location: str, stored: W.Warehouse, loaded_at=L.DEFAULT_LOADED_AT,
                      finished_only: bool = False) -> None:
    """Load the crawls landed so far, in crawl order, in place of any earlier load of this stream.

    Which crawl owns a new event depends on the order of crawls, not on when
    their pages land, and a late page can change where a crawl stops. So each
    load judges all cards anew, from the anchors parsed when they landed. Its
    rows keep the ids that earlier loads gave to the same state, city, date,
    event or distance, so what refers to them stays right.
    """
    landed_in, loads = os.path.join(location, "landed"), os.path.join(location, "loads")
    upto = W.last_batch(spark, landed_in)
    if upto is None:
        return
    n = 2 * upto + (not finished_only)
    landed = landings(spark, landed_in, upto)
    if W.is_committed(spark, loads, n) or n % 2 and W.is_committed(spark, loads, n - 1) and not has_unfinished_crawls(landed):
        return
    known = {t: W.of_committed_batches(spark, loads, f"ids/{t}", _ids_schema(t), n - 1).drop("batch_id") for t in ID_KEYS}
    load = L.load_cards(crawled_cards(landed, finished_only), stored, loaded_at,
                        known_ids=known if W.last_batch(spark, loads) is not None else None)
    outcomes = load.outcomes.withColumn("seq", F.lit(None).cast("bigint"))
    _write_side(outcomes.select(*[f.name for f in OUTCOME_SCHEMA.fields if f.name != "batch_id"]), os.path.join(location, f"load-{n}", "outcomes"), n)
    W.write_batch(spark, os.path.join(location, f"load-{n}", "warehouse"), n, load.changes())
    for t, ids in load.natural_ids().items():
        _write_side(ids.join(known[t], ID_KEYS[t], "left_anti").select(*ID_KEYS[t], "id"), os.path.join(loads, "ids", t), n)
    W.write_batch(spark, loads, n, {})


def page_stream_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every card of the last load."""
    n = W.last_batch(spark, os.path.join(location, "loads"))
    return W.of_committed_batches(spark, os.path.join(location, f"load-{n}"), "outcomes", OUTCOME_SCHEMA, commits_in=os.path.join(location, "loads")).select(
        *CARD_KEY, "slug", "hash_slug", "outcome", "modalities_written")


def page_stream_warehouse(spark: SparkSession, location: str, stored: W.Warehouse) -> W.Warehouse:
    """The stored warehouse with what the last load added."""
    n = W.last_batch(spark, os.path.join(location, "loads"))
    return W.read_warehouse(spark, os.path.join(location, f"load-{n}", "warehouse"), base=stored)


# -- results -------------------------------------------------------------------

RESULT_OUTCOME = T.StructType([T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType()),
                               T.StructField("batch_id", T.LongType())])


def start_result_stream(spark: SparkSession, source: str, stored: W.Warehouse, location: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load raw athlete results as they land; earlier means earlier (landed_at, seq)."""
    wh_dir = os.path.join(location, "warehouse")
    out_dir = os.path.join(location, "outcomes")
    reader = stream_reader(spark, source, schemas.RACE_RESULTS, max_files_per_trigger)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        b = batch_id + 1
        # Nothing was seen before the first batch, so its rows need not be shuffled to find out.
        fresh = batch if b == 1 else batch.join(_seen(spark, location, RESULT_OUTCOME, b - 1).select("seq"), "seq", "left_anti")
        wh = W.read_warehouse(spark, wh_dir, base=stored, upto_batch=b - 1)
        load = R.load_results(fresh, wh, order=["landed_at", "seq"], materialize=checkpoint)
        _write_side(load.outcomes, out_dir, b)
        _write_side(load.rejected, os.path.join(location, "rejected"), b)
        W.write_batch(spark, wh_dir, b, {"category": load.category_new, "result": load.result_new})

    return (reader.writeStream.foreachBatch(load_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def result_stream_outcomes(spark: SparkSession, location: str) -> DataFrame:
    return _seen(spark, location, RESULT_OUTCOME).select("seq", "outcome")
