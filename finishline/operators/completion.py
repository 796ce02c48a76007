"""Filling in what stored events lack from what their listings say by now.

A loader never changes a stored event, so what was missing then stays
missing: finisher counts come out after the race, places and names are often
added late. Only gaps are filled. What is stored stays, ids included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.functions import text as tx
from finishline.functions.ids import assign_ids, max_id
from finishline.operators import load as L
from finishline.operators import validate as V
from finishline.operators.listings import stored_events
from finishline.schemas import UNKNOWN_CITY_NAME
from finishline.session import checkpoint
from finishline.sources.warehouse import Warehouse


@dataclass
class Completion:
    warehouse: Warehouse  # all tables afterwards
    filled: DataFrame     # event_id and how many of its gaps were filled


def _latest(value, present) -> F.Column:
    """The value of the greatest ``seq`` among rows where it is present, with that ``seq``."""
    return F.max(F.when(present, F.struct("seq", value.alias("value"))))


def event_fills(valid: DataFrame, wh: Warehouse) -> DataFrame:
    """``event_id`` with the ``name``, ``event_date``, ``city_name`` and ``abbreviation`` that it lacks and a card has.

    A card's city counts with its state, which has to be a listed one, and
    the stored one if the event has that already.
    """
    known_city = F.col("listed_state") & (F.col("city_name") != UNKNOWN_CITY_NAME)
    # Per state too, as which cards may name the city depends on the stored state. Cards of one event shrink to a few rows in each task.
    offers = valid.groupBy("hash_slug", "abbreviation").agg(
        _latest(F.col("name_clean"), F.col("name_clean") != "").alias("offered_name"),
        _latest(F.col("event_date"), F.col("event_date").isNotNull()).alias("offered_date"),
        _latest(F.struct("city_name", "abbreviation"), known_city).alias("offered_city"))
    is_blank = lambda c: F.coalesce(F.col(c), F.lit("")) == ""
    gaps = stored_events(wh).select(
        F.col("id").alias("event_id"), "hash_slug", is_blank("name").alias("no_name"), F.col("date").isNull().alias("no_date"),
        (F.col("city").isNull() | (F.col("city") == UNKNOWN_CITY_NAME)).alias("no_city"),
        F.when(tx.is_listed_state(F.col("state")), F.col("state")).alias("stored_state")).where("no_name or no_date or no_city")
    in_state = F.col("stored_state").isNull() | (F.col("stored_state") == F.col("abbreviation"))
    found = gaps.join(offers, "hash_slug").groupBy("event_id").agg(
        F.max(F.when(F.col("no_name"), F.col("offered_name")))["value"].alias("name"),
        F.max(F.when(F.col("no_date"), F.col("offered_date")))["value"].alias("event_date"),
        F.max(F.when(F.col("no_city") & in_state, F.col("offered_city")))["value"].alias("city"))
    return found.select("event_id", "name", "event_date", "city.*").where("name is not null or event_date is not null or city_name is not null")


def finisher_fills(valid: DataFrame, wh: Warehouse) -> DataFrame:
    """``id``, ``event_id`` and ``finishers`` of stored distances that lack a count which a card has."""
    listed = (valid.select("hash_slug", "seq", F.inline(L.last_distance_items())).where("finishers is not null")
              .groupBy("hash_slug", "distance").agg(F.max(F.struct("seq", "finishers"))["finishers"].alias("finishers")))
    events = wh.event.groupBy("hash_slug").agg(F.min("id").alias("event_id"))
    return (wh.modality.where("finishers is null").select("id", "event_id", F.col("distance").cast("int").alias("distance"))
            .join(events, "event_id").join(listed, ["hash_slug", "distance"]).select("id", "event_id", "finishers"))


def _free_after(table: DataFrame, references: DataFrame, column: str) -> F.Column:
    """The largest id that a table holds or another one refers to: a new row must not turn up where a reference led nowhere."""
    return F.greatest(max_id(table), max_id(references, column))


def complete_stored_events(cards: DataFrame, wh: Warehouse) -> Completion:
    """Fill the gaps of stored events from their valid cards, the latest one that has a value for each.

    Gaps are an empty name, a date or city that is missing or unknown, and
    distances without a number of finishers. Of events with the same
    identity the one with the smallest id is completed. States, cities and
    dates that the tables lack are added. Doing it again fills nothing.
    """
    valid = checkpoint(V.prepare_cards(cards).where("reason is null").select(
        "hash_slug", "seq", "name_clean", "event_date", "city_name", "abbreviation", "state_name", "listed_state", "distances", "finishers"))
    fills, runners = checkpoint(event_fills(valid, wh)), checkpoint(finisher_fills(valid, wh))

    places = fills.where("city_name is not null").select("city_name", "abbreviation").distinct()
    states = places.select("abbreviation").distinct().join(wh.state, "abbreviation", "left_anti")
    states = assign_ids(states, ["abbreviation"], _free_after(wh.state, wh.city, "state_id"))
    state = wh.state.unionByName(checkpoint(states.select("id", tx.state_name(F.col("abbreviation")).alias("name"), "abbreviation")))
    state_ids = state.groupBy("abbreviation").agg(F.min("id").alias("state_id"))
    cities = places.join(L.stored_city_pairs(wh.city, wh.state), ["city_name", "abbreviation"], "left_anti").join(state_ids, "abbreviation")
    cities = assign_ids(cities, ["city_name", "abbreviation"], _free_after(wh.city, wh.event, "city_id"))
    city = wh.city.unionByName(checkpoint(cities.select("id", F.col("city_name").alias("name"), "state_id")))
    days = fills.select(F.col("event_date").alias("date")).dropna().distinct().join(wh.date, "date", "left_anti")
    days = assign_ids(days, ["date"], _free_after(wh.date, wh.event, "date_id"))
    date = wh.date.unionByName(checkpoint(days.select(
        "id", "date", F.dayofmonth("date").cast("smallint").alias("day"), F.month("date").cast("smallint").alias("month"),
        F.year("date").cast("smallint").alias("year"), tx.iso_weekday(F.col("date")).alias("day_of_week"), F.lit(False).alias("is_holiday"))))

    date_ids = date.groupBy(F.col("date").alias("event_date")).agg(F.min("id").alias("new_date"))
    new = (fills.join(L.stored_city_pairs(city, state).withColumnRenamed("city_id", "new_city"), ["city_name", "abbreviation"], "left")
           .join(date_ids, "event_date", "left").select(F.col("event_id").alias("id"), F.col("name").alias("new_name"), "new_city", "new_date"))
    event = wh.event.join(new, "id", "left").withColumns({
        "name": F.coalesce("new_name", "name"), "city_id": F.coalesce("new_city", "city_id"), "date_id": F.coalesce("new_date", "date_id")})
    modality = (wh.modality.join(runners.select("id", F.col("finishers").alias("counted")), "id", "left")
                .withColumn("finishers", F.coalesce("finishers", "counted")))

    one = lambda c: F.col(c).isNotNull().cast("bigint")
    filled = (fills.select("event_id", (one("name") + one("event_date") + one("city_name")).alias("n"))
              .unionByName(runners.select("event_id", F.lit(1).cast("bigint").alias("n"))).groupBy("event_id").agg(F.sum("n").alias("filled")))
    return Completion(wh.replace(state=state, city=city, date=date, event=event.select(*wh.event.columns), modality=modality.select(*wh.modality.columns)), filled)
