"""What the listing says about events over time, against itself and against the stored events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finishline.functions import text as tx
from finishline.operators import load as L
from finishline.operators import validate as V
from finishline.schemas import UNKNOWN_CITY_NAME
from finishline.sources.warehouse import Warehouse

ENTRY = ["name", "date", "city", "state", "total_finishers"]


def event_listing_history(cards: DataFrame, landed: DataFrame) -> DataFrame:
    """Numbered versions of each event's entry, from crawl to crawl.

    A crawl's first card of an event is its entry there. Crawls go by their
    earliest landing. A version is a run of crawls whose entries are equal,
    null being equal to null; crawls that don't list the event don't end it.
    An event has at most one row a crawl by then, whatever it had in cards.
    """
    crawls = landed.groupBy("crawl_id").agg(F.min("fetched_at").alias("began"))
    entries = (cards.select("crawl_id", "page_num", "card_pos", tx.slug_hash("slug").alias("hash_slug"), *ENTRY).where("hash_slug is not null")
               .groupBy("hash_slug", "crawl_id").agg(F.min_by(F.struct(*ENTRY), F.struct("page_num", "card_pos")).alias("entry")))
    crawled = Window.partitionBy("hash_slug").orderBy("began", "crawl_id")
    same = reduce(lambda a, b: a & b, [F.col(f"entry.{c}").eqNullSafe(F.col(f"last.{c}")) for c in ENTRY])
    numbered = (entries.join(crawls, "crawl_id").withColumn("last", F.lag("entry").over(crawled))
                .withColumn("version", F.sum(F.when(F.col("last").isNotNull() & same, 0).otherwise(1)).over(crawled)))
    at = F.struct("began", "crawl_id")
    return numbered.groupBy("hash_slug", "version").agg(
        F.min(at)["crawl_id"].alias("first_crawl_id"), F.max(at)["crawl_id"].alias("last_crawl_id"), F.count("*").alias("crawls"),
        F.min_by("entry", at).alias("entry")).select("hash_slug", "version", "first_crawl_id", "last_crawl_id", "crawls", "entry.*")


def stored_events(wh: Warehouse) -> DataFrame:
    """One row for each stored identity, the smallest id if it is repeated, with its place and date; null where a row is missing."""
    event = wh.event.groupBy("hash_slug").agg(F.min_by(F.struct("id", "name", "city_id", "date_id"), "id").alias("e")).select("hash_slug", "e.*")
    city = wh.city.select(F.col("id").alias("city_id"), F.col("name").alias("city"), "state_id")
    state = wh.state.select(F.col("id").alias("state_id"), F.col("abbreviation").alias("state"))
    date = wh.date.select(F.col("id").alias("date_id"), "date")
    return event.join(city, "city_id", "left").join(state, "state_id", "left").join(date, "date_id", "left")


def stale_event_report(cards: DataFrame, wh: Warehouse) -> DataFrame:
    """Where the latest valid card of a stored event says something else than is stored, one row a field.

    Fields are ``name``, ``city``, ``state``, ``date`` and, for each distance
    of the card, ``finishers:<km>``. Nothing is listed by a null, an empty
    name, or the placeholders of an unknown city or state.
    """
    valid = V.prepare_cards(cards).where("reason is null")
    listed = {"name": F.nullif("name_clean", F.lit("")), "city": F.when(F.col("city_name") != UNKNOWN_CITY_NAME, F.col("city_name")),
              "state": F.when(F.col("listed_state"), F.col("abbreviation")), "date": F.col("event_date").cast("string")}
    latest = (valid.select("hash_slug", "seq", F.struct("seq", *[c.alias(k) for k, c in listed.items()], L.last_distance_items().alias("items")).alias("card"))
              .groupBy("hash_slug").agg(F.max_by("card", "seq").alias("card")))
    both = stored_events(wh).withColumnRenamed("id", "event_id").join(latest, "hash_slug")
    fields = F.array(*[F.struct(F.lit(k).alias("field"), F.col(k).cast("string").alias("stored"), F.col(f"card.{k}").alias("listed")) for k in listed])
    rows = both.select("event_id", "card.seq", F.inline(fields))
    runners = wh.modality.groupBy("event_id", F.col("distance").cast("int").alias("distance")).agg(F.min_by("finishers", "id").cast("string").alias("stored"))
    items = (both.select("event_id", "card.seq", F.inline("card.items")).join(runners, ["event_id", "distance"], "left")
             .select("event_id", "seq", F.concat(F.lit("finishers:"), "distance").alias("field"), "stored", F.col("finishers").cast("string").alias("listed")))
    return (rows.unionByName(items).where(F.col("listed").isNotNull() & ~F.col("listed").eqNullSafe(F.col("stored")))
            .select("event_id", "field", "stored", "listed", "seq"))
