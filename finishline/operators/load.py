"""Loading a batch of event cards into the warehouse.

Sequentially, each card is one transaction: a card whose identity is stored
(or was stored by an earlier card) is a duplicate; otherwise it fails as a
whole on a bad date, over-long text or an out-of-range distance, or on the
one-owner rule of the placeholder state name, and otherwise it inserts its
state, city, date, event and distances. The set form used here computes the
same outcome for every card at once:

1. derive and validate every card (narrow, no shuffle);
2. mark identities already stored (one join on ``hash_slug``);
3. find the placeholder owner (one value) and, per identity, the earliest
   card that may be stored (a partial ``min`` aggregate);
4. join that back to label each card, then build the dimension rows from
   the inserted cards only, since a failed card leaves nothing behind.

Dimension lookups are resolved on their distinct keys first (a handful of
states, cities and dates), so the wide card table only joins small tables,
which adaptive execution broadcasts after measuring them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.functions import text as tx
from finishline.functions.ids import assign_ids, max_id
from finishline.operators import validate as v
from finishline.schemas import CARD_KEY
from finishline.session import checkpoint
from finishline.sources.warehouse import Warehouse

DEFAULT_LOADED_AT = dt.datetime(2027, 1, 1, 0, 0, 0)

OUTCOMES = ["blank_slug", "duplicate", "bad_date", "bad_text", "bad_modality",
            "state_name_conflict", "inserted"]


@dataclass
class CardLoad:
    """Everything one card batch produces."""
    outcomes: DataFrame       # per card: position, slug, hash_slug, outcome, modalities_written
    accepted: DataFrame       # inserted cards with derived columns
    rejected: DataFrame       # cards that failed, with their reason
    state: DataFrame          # state table after the load
    state_changes: DataFrame  # new states and stored states whose name was refreshed
    city_new: DataFrame       # new city rows, with their state's code
    dates: DataFrame          # date rows of accepted events, with is_new
    event_new: DataFrame      # new event rows
    modality_new: DataFrame   # new modality rows (with hash_slug)
    owner: F.Column           # code owning the placeholder state name (scalar)
    judged: DataFrame         # every card with derived columns and outcome

    def owner_code(self):
        """The placeholder owner as a value (one small query)."""
        return self.judged.sparkSession.range(1).select(self.owner.alias("o")).first()["o"]

    def changes(self) -> dict[str, DataFrame]:
        """Rows this batch adds or changes, per warehouse table."""
        return {
            "state": self.state_changes,
            "city": self.city_new,
            "date": self.dates.drop("is_new"),
            "event": self.event_new,
            "modality": self.modality_new,
        }

    def natural_ids(self) -> dict[str, DataFrame]:
        """The id that every new or changed row has, by table and natural key; see ``load_cards``."""
        return {
            "state": self.state_changes.select("abbreviation", "id"),
            "city": self.city_new.select(F.col("name").alias("city_name"), F.col("state").alias("abbreviation"), "id"),
            "date": self.dates.select("date", "id"),
            "event": self.event_new.select("hash_slug", "id"),
            "modality": self.modality_new.select("hash_slug", F.col("distance").cast("int").alias("distance"), "id"),
        }


def judge_cards(marked: DataFrame, owner: F.Column) -> DataFrame:
    """Label every card with its load outcome."""
    allowed = v.candidates(marked).filter(v.allowed_state(owner))
    first = (v.earliest_per_hash(allowed)
             .select("hash_slug", F.struct(*[F.col(c) for c in CARD_KEY]).alias("_accepted_at")))
    me = v.order_key()
    conflict = ~v.allowed_state(owner)
    outcome = (F.when(F.col("blank"), F.lit("blank_slug"))
               .when(F.col("stored") | F.coalesce(F.col("_accepted_at") < me, F.lit(False)), F.lit("duplicate"))
               .when(F.col("reason").isNotNull(), F.col("reason"))
               .when(conflict, F.lit("state_name_conflict"))
               .when(F.col("_accepted_at") == me, F.lit("inserted"))
               .otherwise(F.lit("duplicate")))
    judged = marked.join(first, "hash_slug", "left").withColumn("outcome", outcome)
    return (judged.withColumn(
        "modalities_written",
        F.when(F.col("outcome") == "inserted", F.col("digit_items")).otherwise(F.lit(0)).cast("int"))
        .drop("_accepted_at"))


def upsert_states(accepted: DataFrame, state: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """States added or renamed: a known abbreviation keeps its id and gets the accepted card's name."""
    names = accepted.groupBy("abbreviation").agg(F.min("state_name").alias("name"))
    renamed = state.select("id", "abbreviation").join(names, "abbreviation").select("id", "name", "abbreviation")
    added = assign_ids(names.join(state.select("abbreviation"), "abbreviation", "left_anti"), ["abbreviation"], max_id(state), known=known)
    return renamed.unionByName(added.select("id", "name", "abbreviation"))


def stored_city_pairs(city: DataFrame, state: DataFrame) -> DataFrame:
    """Stored cities as (city_name, abbreviation, city_id); the smallest id wins a repeat."""
    return (city.join(state.select(F.col("id").alias("state_id"), "abbreviation"), "state_id")
            .groupBy(F.col("name").alias("city_name"), "abbreviation")
            .agg(F.min("id").alias("city_id")))


def upsert_cities(accepted: DataFrame, city: DataFrame, state: DataFrame, state_after: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """New cities of accepted events: ``id``, ``name``, ``state_id``, and the state's abbreviation as ``state``."""
    new = (accepted.select("city_name", "abbreviation").distinct()
           .join(stored_city_pairs(city, state), ["city_name", "abbreviation"], "left_anti")
           .join(state_after.select(F.col("id").alias("state_id"), "abbreviation"), "abbreviation"))
    return assign_ids(new, ["city_name", "abbreviation"], max_id(city), known=known).select(
        "id", F.col("city_name").alias("name"), "state_id", F.col("abbreviation").alias("state"))


def upsert_dates(accepted: DataFrame, date: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per event date of an accepted card, with id, ISO weekday, kept holiday flag, is_new."""
    days = accepted.select(F.col("event_date").alias("date")).distinct()
    stored = (date.groupBy("date")
              .agg(F.min_by(F.struct("id", "is_holiday"), "id").alias("_s"))
              .select("date", F.col("_s.id").alias("stored_id"), F.col("_s.is_holiday").alias("stored_holiday")))
    j = days.join(stored, "date", "left")
    new = assign_ids(j.filter(F.col("stored_id").isNull()).select("date"), ["date"], max_id(date),
                     id_col="new_id", known=known)
    j = j.join(new, "date", "left")
    return j.select(
        F.coalesce("stored_id", "new_id").alias("id"),
        "date",
        F.dayofmonth("date").cast("smallint").alias("day"),
        F.month("date").cast("smallint").alias("month"),
        F.year("date").cast("smallint").alias("year"),
        tx.iso_weekday(F.col("date")).alias("day_of_week"),
        F.coalesce("stored_holiday", F.lit(False)).alias("is_holiday"),
        F.col("stored_id").isNull().alias("is_new"))


def build_events(accepted: DataFrame, city_lookup: DataFrame, dates: DataFrame,
                 start_after, loaded_at, known: DataFrame | None = None) -> DataFrame:
    """New event rows with resolved city and date ids (NULL name becomes '')."""
    rows = (accepted.select("hash_slug", "slug_clean", "name_clean", "city_name", "abbreviation",
                            "event_date", *CARD_KEY)
            .join(city_lookup, ["city_name", "abbreviation"], "left")
            .join(dates.select(F.col("id").alias("date_id"), F.col("date").alias("event_date")),
                  "event_date", "left"))
    rows = assign_ids(rows, ["hash_slug"], start_after, known=known)
    return rows.select(
        "id",
        F.col("slug_clean").alias("slug"),
        "hash_slug",
        F.coalesce("name_clean", F.lit("")).alias("name"),
        "city_id", "date_id",
        F.lit(loaded_at).cast("timestamp").alias("created_at"),
        "city_name", "abbreviation", "event_date")


def last_distance_items() -> F.Column:
    """Distance items with an all-digit km, integer-valued, the last repeat of each value kept."""
    items = v.distance_items()
    digit = F.filter(items, lambda x: F.coalesce(tx.all_digits(x["km"]), F.lit(False)))
    valued = F.transform(digit, lambda x: F.struct(
        x["km"].try_cast("int").alias("distance"), x["finishers"].alias("finishers"), x["pos"].alias("pos")))
    return F.filter(valued, lambda x: ~F.exists(
        valued, lambda y: (y["distance"] == x["distance"]) & (y["pos"] > x["pos"])))


def build_modalities(accepted: DataFrame, event_new: DataFrame, start_after, known: DataFrame | None = None) -> DataFrame:
    """One modality row per accepted event and integer distance; the last repeat wins.

    Repeats are resolved inside each card's own array, so no shuffle is needed.
    """
    ids = event_new.select(F.col("id").alias("event_id"), "hash_slug")
    items = (accepted.select("hash_slug", F.explode(last_distance_items()).alias("it"))
             .select("hash_slug",
                     F.col("it.distance").cast("smallint").alias("distance"),
                     F.col("it.finishers").cast("int").alias("finishers"))
             .join(ids, "hash_slug"))
    return assign_ids(items, ["hash_slug", "distance"], start_after, known=known).select(
        "id", "event_id", "distance", "finishers", "hash_slug")


def load_cards(cards: DataFrame, wh: Warehouse, loaded_at=DEFAULT_LOADED_AT, materialize=None,
               fold_unknown_states: bool = False, known_ids: dict[str, DataFrame] | None = None) -> CardLoad:
    """Load a batch of cards against the stored warehouse ``wh``.

    ``materialize`` keeps the labelled cards and the new dimension rows, so
    that what builds on them reads them instead of computing them again. The
    default writes them to the reliable checkpoint folder, which also cuts
    the lineage that later plans would otherwise re-analyse.

    ``known_ids`` are ids given by an earlier load of overlapping cards
    against the same tables, as its ``natural_ids``: rows that come out of
    this load too keep them.
    """
    materialize = materialize or checkpoint
    known = known_ids or {}
    marked = materialize(v.mark_stored(v.prepare_cards(cards, fold_unknown_states), wh.event))
    owner = v.placeholder_owner(marked, wh.state)
    judged = materialize(judge_cards(marked, owner))
    accepted = judged.filter(F.col("outcome") == "inserted")
    rejected = judged.filter(F.col("outcome").isin("blank_slug", "bad_date", "bad_text", "bad_modality",
                                                   "state_name_conflict"))
    state_changes = materialize(upsert_states(accepted, wh.state, known.get("state")))
    state_after = wh.state.join(state_changes.select("id"), "id", "left_anti").select("id", "name", "abbreviation").unionByName(state_changes)
    city_new = materialize(upsert_cities(accepted, wh.city, wh.state, state_after, known.get("city")))
    city_lookup = stored_city_pairs(wh.city, wh.state).unionByName(
        city_new.select(F.col("name").alias("city_name"), F.col("state").alias("abbreviation"), F.col("id").alias("city_id")))
    dates = materialize(upsert_dates(accepted, wh.date, known.get("date")))
    events = materialize(build_events(accepted, city_lookup, dates, max_id(wh.event), loaded_at, known.get("event")))
    modalities = materialize(build_modalities(accepted, events, max_id(wh.modality), known.get("modality")))
    outcomes = judged.select(*(["seq"] if "seq" in judged.columns else []), *CARD_KEY, "slug", "hash_slug",
                             "outcome", "modalities_written")
    return CardLoad(outcomes=outcomes, accepted=accepted, rejected=rejected, state=state_after,
                    state_changes=state_changes, city_new=city_new, dates=dates,
                    event_new=events, modality_new=modalities, owner=owner, judged=judged)


def load_summary(outcomes: DataFrame) -> DataFrame:
    """inserted and skipped (blank, duplicate and failed alike) over one batch."""
    return outcomes.agg(
        F.count_if(F.col("outcome") == "inserted").cast("bigint").alias("inserted"),
        F.count_if(F.col("outcome") != "inserted").cast("bigint").alias("skipped"))


def unknown_state_report(outcomes_with_codes: DataFrame) -> DataFrame:
    """Per unlisted state code of a batch: cards, inserted, lost to the one-owner rule, other."""
    c = outcomes_with_codes.filter(~F.col("listed_state"))
    return c.groupBy("abbreviation").agg(
        F.count(F.lit(1)).cast("bigint").alias("cards"),
        F.count_if(F.col("outcome") == "inserted").cast("bigint").alias("inserted"),
        F.count_if(F.col("outcome") == "state_name_conflict").cast("bigint").alias("state_name_conflict"),
        F.count_if(~F.col("outcome").isin("inserted", "state_name_conflict")).cast("bigint").alias("other"))


def preview_events(cards: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` cards in arrival order, stored or not, with a d/m/y date (missing parts 'None')."""
    from pyspark.sql import Window

    def part(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("None"))

    first = cards.orderBy(*CARD_KEY).limit(n)
    w = Window.orderBy(*CARD_KEY)
    return first.select(
        F.row_number().over(w).cast("int").alias("rank"), "name", "url", "slug", "city", "state",
        F.concat_ws("/", part("day"), part("month"), part("year")).alias("date_text"),
        "total_finishers")
