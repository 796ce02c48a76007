"""Card validation and deduplication, before anything is stored.

An event loads completely or not at all, and a card that fails leaves
nothing behind, so a later valid card with the same identity can still
load. The set form of that sequential rule is: validate every card first,
then keep, per identity, the earliest valid card that is not yet stored.

"Earliest per identity" is computed as a ``min`` aggregate over the card
position (partial aggregation on the map side, so an identity that holds a
third of all cards costs one row per task, not one task for all its cards)
and joined back on the identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.functions import text as tx
from finishline.operators.cards import distinct_cards
from finishline.schemas import CARD_KEY, UNKNOWN_CITY_NAME, UNKNOWN_STATE_ABBR, UNKNOWN_STATE_NAME

SMALLINT_MAX = 32767
INT_MAX = 2147483647


def order_key() -> F.Column:
    """The arrival order of a card as one sortable struct."""
    return F.struct(*[F.col(c) for c in CARD_KEY])


def distance_items(distances="distances", finishers="finishers") -> F.Column:
    """The card's distance items as an array of (km, finishers, pos) structs, in list order."""
    return F.transform(
        F.col(distances),
        lambda km, i: F.struct(km.alias("km"),
                               F.try_element_at(F.col(finishers), i + 1).alias("finishers"),
                               i.alias("pos")))


def prepare_cards(cards: DataFrame, fold_unknown_states: bool = False) -> DataFrame:
    """One row per card with every derived column the loader needs.

    With ``fold_unknown_states`` every unlisted code is stored as NI, so no
    card can lose to the one-owner rule of the placeholder name (the
    default keeps codes as given, as the stored warehouse does).

    Adds: blank, slug_clean, hash_slug, name_clean, abbreviation, state_name,
    listed_state, city_name, event_date, day_of_week, reason (first failing
    rule, duplicates and state conflicts aside) and digit_items (distance
    items whose km is all ASCII digits, repeats counted).
    """
    c = distinct_cards(cards)
    items = distance_items()
    digit_items = F.filter(items, lambda x: F.coalesce(tx.all_digits(x["km"]), F.lit(False)))
    bad_item = F.exists(digit_items, lambda x: ~tx.digits_value_in(x["km"], 1, SMALLINT_MAX) | F.coalesce(
        ~x["finishers"].between(0, INT_MAX), F.lit(False)))
    city = tx.strip("city")
    city_name = F.when(city.isNull() | (city == ""), F.lit(UNKNOWN_CITY_NAME)).otherwise(city)
    slug_clean = tx.strip("slug")
    name_clean = tx.strip("name")
    abbreviation = tx.state_abbreviation("state")
    if fold_unknown_states:
        abbreviation = F.when(tx.is_listed_state(abbreviation), abbreviation).otherwise(F.lit(UNKNOWN_STATE_ABBR))
    event_date = tx.calendar_date("year", "month", "day")
    nul = "\u0000"
    bad_text = (F.coalesce(F.length(slug_clean) > 255, F.lit(False))
                | F.coalesce(F.length(name_clean) > 255, F.lit(False))
                | (F.length(city_name) > 150)
                | F.coalesce(F.col("slug").contains(nul), F.lit(False))
                | F.coalesce(F.col("name").contains(nul), F.lit(False))
                | city_name.contains(nul))
    blank = tx.is_blank("slug")
    reason = (F.when(blank, F.lit("blank_slug"))
              .when(event_date.isNull(), F.lit("bad_date"))
              .when(bad_text, F.lit("bad_text"))
              .when(F.coalesce(bad_item, F.lit(False)), F.lit("bad_modality")))
    return c.select(
        "*",
        blank.alias("blank"),
        slug_clean.alias("slug_clean"),
        tx.slug_hash("slug").alias("hash_slug"),
        name_clean.alias("name_clean"),
        abbreviation.alias("abbreviation"),
        tx.state_name(abbreviation).alias("state_name"),
        tx.is_listed_state(abbreviation).alias("listed_state"),
        city_name.alias("city_name"),
        event_date.alias("event_date"),
        tx.iso_weekday(event_date).alias("day_of_week"),
        reason.alias("reason"),
        F.coalesce(F.size(digit_items), F.lit(0)).cast("int").alias("digit_items"))


def hash_slugs(cards: DataFrame) -> DataFrame:
    """Blank flag and identity hash of every card."""
    return prepare_cards(cards).select(*CARD_KEY, "blank", "hash_slug")


def stored_hashes(event: DataFrame) -> DataFrame:
    """Distinct identity hashes already in the event table."""
    return event.select("hash_slug").where(F.col("hash_slug").isNotNull()).distinct()


def mark_stored(prepared: DataFrame, event: DataFrame) -> DataFrame:
    """Add ``stored``: the card's hash is already in the event table (exact comparison)."""
    known = stored_hashes(event).withColumn("stored", F.lit(True))
    return (prepared.join(known, "hash_slug", "left")
            .withColumn("stored", F.coalesce(F.col("stored"), F.lit(False))))


def new_events(cards: DataFrame, event: DataFrame) -> DataFrame:
    """Cards with a non-blank slug whose identity is not stored; batch twins all kept."""
    p = prepare_cards(cards).filter(~F.col("blank"))
    return (p.join(stored_hashes(event), "hash_slug", "left_anti")
            .select(*CARD_KEY, "hash_slug"))


def standardize_locations(cards: DataFrame) -> DataFrame:
    return prepare_cards(cards).select(*CARD_KEY, "abbreviation", "state_name", "city_name")


def validate_dates(cards: DataFrame) -> DataFrame:
    return prepare_cards(cards).select(
        *CARD_KEY, "event_date", F.col("event_date").isNotNull().alias("valid"), "day_of_week")


def quarantine_events(cards: DataFrame) -> DataFrame:
    """Every card with the first reason that would fail its whole event (NULL when valid)."""
    return prepare_cards(cards).select(*CARD_KEY, "reason")


def split_quarantine(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid cards, rejected cards with reason)."""
    q = prepare_cards(cards)
    return q.filter(F.col("reason").isNull()), q.filter(F.col("reason").isNotNull())


def candidates(marked: DataFrame) -> DataFrame:
    """New, valid cards: the ones that may be stored."""
    return marked.filter(~F.col("blank") & ~F.col("stored") & F.col("reason").isNull())


def earliest_per_hash(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per hash_slug, the position (and ``extra`` columns) of its earliest row."""
    fields = [F.col(c) for c in CARD_KEY] + [F.col(c) for c in (extra or [])]
    return (rows.groupBy("hash_slug").agg(F.min(F.struct(*fields)).alias("_first"))
            .select("hash_slug", *[F.col("_first")[c].alias(c) for c in CARD_KEY + (extra or [])]))


def first_valid_events(cards: DataFrame, event: DataFrame) -> DataFrame:
    """Per new identity, the earliest valid card; invalid earlier twins do not block it."""
    marked = mark_stored(prepare_cards(cards), event)
    return earliest_per_hash(candidates(marked)).select(*CARD_KEY, "hash_slug")


def stored_owner(state: DataFrame) -> F.Column:
    """Code of the stored state named 'Não informado' (smallest id), NULL if none (scalar subquery)."""
    return (state.filter(F.col("name") == UNKNOWN_STATE_NAME)
            .agg(F.min_by("abbreviation", "id")).scalar())


def placeholder_owner(marked: DataFrame, state: DataFrame) -> F.Column:
    """The one code allowed to carry the placeholder state name, as a scalar column.

    The stored owner if there is one, else the code of the earliest
    first-valid card whose code is not listed, else NULL. Both parts are
    partial aggregates evaluated once as scalar subqueries.
    """
    winners = earliest_per_hash(candidates(marked), ["abbreviation", "listed_state"])
    first_unknown = (winners.filter(~F.col("listed_state"))
                     .agg(F.min_by("abbreviation", F.struct(*[F.col(c) for c in CARD_KEY]))).scalar())
    return F.coalesce(stored_owner(state), first_unknown)


def allowed_state(owner: F.Column) -> F.Column:
    """A card's code may be stored: listed, or the placeholder owner."""
    return F.col("listed_state") | F.coalesce(F.col("abbreviation") == owner, F.lit(False))


def resolve_unknown_states(cards: DataFrame, state: DataFrame, event: DataFrame) -> DataFrame:
    """Accepted cards: earliest new valid card per identity whose code may own the placeholder."""
    marked = mark_stored(prepare_cards(cards), event)
    owner = placeholder_owner(marked, state)
    allowed = candidates(marked).filter(allowed_state(owner))
    return earliest_per_hash(allowed, ["abbreviation"]).select(*CARD_KEY, "hash_slug", "abbreviation")
