"""Reports over the stored warehouse and over card batches.

All are aggregations with map-side partial aggregation; joins to the small
dimensions (state, city, date) are left to adaptive execution, which
broadcasts them once their measured size is known to be small. Per-group
top-k uses ``row_number() <= k``, which Spark evaluates with a partial
``WindowGroupLimit`` before the shuffle, so a huge group sends only k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finishline.functions import text as tx
from finishline.operators.cards import distinct_cards
from finishline.sources.warehouse import Warehouse


def _places(wh: Warehouse) -> DataFrame:
    """event id -> state abbreviation, year and month of its date (events missing a parent dropped)."""
    city = wh.city.select(F.col("id").alias("city_id"), "state_id")
    state = wh.state.select(F.col("id").alias("state_id"), "abbreviation")
    date = wh.date.select(F.col("id").alias("date_id"), "date")
    return (wh.event.select(F.col("id").alias("event_id"), "city_id", "date_id")
            .join(city, "city_id").join(state, "state_id").join(date, "date_id")
            .select("event_id", "abbreviation", F.year("date").alias("year"), F.month("date").alias("month")))


def event_catalog(wh: Warehouse) -> DataFrame:
    """One flat row per stored event: place, date, weekday, holiday, distances and finishers."""
    mods = wh.modality.groupBy("event_id").agg(
        F.array_sort(F.collect_set("distance")).alias("distances"),
        F.sum("finishers").cast("bigint").alias("finishers"))
    city = wh.city.select(F.col("id").alias("city_id"), F.col("name").alias("city"), "state_id")
    state = wh.state.select(F.col("id").alias("state_id"), "abbreviation")
    date = wh.date.select(F.col("id").alias("date_id"), F.col("date").alias("event_date"), "is_holiday")
    return (wh.event.join(city, "city_id", "left").join(state, "state_id", "left")
            .join(date, "date_id", "left")
            .join(mods, wh.event["id"] == mods["event_id"], "left")
            .select(F.col("id").alias("event_id"), "slug", "name", "city", "abbreviation", "event_date",
                    tx.iso_weekday(F.col("event_date")).alias("day_of_week"), "is_holiday",
                    F.col("distances").cast("array<smallint>"), "finishers"))


def events_by_state_month(wh: Warehouse) -> DataFrame:
    return (_places(wh).groupBy("abbreviation", "year", "month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("events")))


def finishers_by_state_year(wh: Warehouse) -> DataFrame:
    mods = wh.modality.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("finishers").alias("f"))
    return (_places(wh).join(mods, "event_id", "left")
            .groupBy("abbreviation", "year")
            .agg(F.count(F.lit(1)).cast("bigint").alias("events"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("modalities"),
                 F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("finishers")))


def distance_mix(wh: Warehouse) -> DataFrame:
    total = wh.modality.agg(F.countDistinct("event_id").cast("double")).scalar()
    return (wh.modality.groupBy("distance")
            .agg(F.countDistinct("event_id").cast("bigint").alias("events"),
                 F.coalesce(F.sum("finishers"), F.lit(0)).cast("bigint").alias("finishers"))
            .withColumn("event_share", F.col("events") / total))


def weekday_profile(wh: Warehouse) -> DataFrame:
    date = wh.date.select(F.col("id").alias("date_id"), "date", "is_holiday")
    return (wh.event.select("date_id").join(date, "date_id")
            .groupBy(tx.iso_weekday(F.col("date")).alias("day_of_week"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("events"),
                 F.count_if(F.col("is_holiday")).cast("bigint").alias("holiday_events")))


def modality_result_reconcile(wh: Warehouse) -> DataFrame:
    counts = wh.result.groupBy("modality_id").agg(F.count(F.lit(1)).alias("result_rows"))
    return (wh.modality.join(counts, wh.modality["id"] == counts["modality_id"], "left")
            .select(F.col("id").alias("modality_id"), "event_id", "distance", "finishers",
                    F.coalesce("result_rows", F.lit(0)).cast("bigint").alias("result_rows"))
            .withColumn("difference", (F.col("result_rows") - F.col("finishers")).cast("bigint")))


def category_podium(wh: Warehouse, places: int = 3) -> DataFrame:
    w = Window.partitionBy("modality_id", "category_id").orderBy("overall_pos", "finish_time_us", "id")
    return (wh.result.filter(F.col("overall_pos") > 0)
            .withColumn("place", F.row_number().over(w))
            .filter(F.col("place") <= places)
            .select("modality_id", "category_id", F.col("place").cast("int"), F.col("id").alias("result_id"),
                    "athlete_name", "overall_pos", "finish_time_us"))


def category_time_stats(wh: Warehouse) -> DataFrame:
    return wh.result.groupBy("modality_id", "category_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("results"),
        F.min("finish_time_us").alias("fastest_us"),
        F.max("finish_time_us").alias("slowest_us"),
        F.avg(F.col("finish_time_us") / F.lit(1_000_000.0)).alias("mean_s"))


def team_standings(wh: Warehouse) -> DataFrame:
    team = tx.strip("team")
    teams = (wh.result.filter(team != "")
             .groupBy("event_id", team.alias("team"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("finishers"),
                  F.min(F.when(F.col("overall_pos") > 0, F.col("overall_pos"))).alias("best_pos")))
    w = Window.partitionBy("event_id").orderBy(F.col("finishers").desc())
    return teams.withColumn("team_rank", F.rank().over(w).cast("bigint"))


def event_result_summary(wh: Warehouse) -> DataFrame:
    per = wh.result.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("results"),
        F.countDistinct("modality_id").cast("bigint").alias("modalities"),
        F.countDistinct("category_id").cast("bigint").alias("categories"),
        F.countDistinct("athlete_name").cast("bigint").alias("athletes"),
        F.min("finish_time_us").alias("fastest_us"))
    ev = wh.event.select(F.col("id").alias("event_id"), "slug")
    return per.join(ev, "event_id", "left").select(
        "event_id", "slug", "results", "modalities", "categories", "athletes", "fastest_us")


def approx_pace_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile pace (s/km) per distance; rank error about 1/accuracy."""
    mod = wh.modality.groupBy("id").agg(F.min_by("distance", "id").alias("distance"))
    r = wh.result.filter(F.col("pace_us").isNotNull()).join(
        mod.withColumnRenamed("id", "modality_id"), "modality_id")
    q = F.percentile_approx(F.col("pace_us"), [0.5, 0.9], accuracy)
    return (r.groupBy("distance").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q"))
            .select("distance", "rows", (F.col("q")[0] / F.lit(1_000_000.0)).alias("p50_s"),
                    (F.col("q")[1] / F.lit(1_000_000.0)).alias("p90_s")))


def approx_distinct_athletes(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    ev = wh.event.select(F.col("id").alias("event_id"), "date_id")
    date = wh.date.select(F.col("id").alias("date_id"), "year")
    athlete = F.lower(tx.strip("athlete_name"))
    return (wh.result.select("event_id", athlete.alias("athlete"))
            .join(ev, "event_id").join(date, "date_id")
            .groupBy("year")
            .agg(F.approx_count_distinct("athlete", rsd).cast("double").alias("athletes")))


def approx_events_per_crawl(cards: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (cards.filter(~tx.is_blank("slug"))
            .groupBy("crawl_id")
            .agg(F.approx_count_distinct(tx.slug_hash("slug"), rsd).cast("double").alias("events")))


def slug_twins(cards: DataFrame, event: DataFrame) -> DataFrame:
    """Identities written with more than one distinct slug across the batch and stored events."""
    c = (distinct_cards(cards).filter(~tx.is_blank("slug"))
         .select(tx.strip("slug").alias("s"), F.lit(1).alias("is_card"), F.lit(False).alias("is_stored")))
    e = (event.filter(~tx.is_blank("slug"))
         .select(tx.strip("slug").alias("s"), F.lit(0).alias("is_card"), F.lit(True).alias("is_stored")))
    both = c.unionByName(e).withColumn("hash_slug", tx.slug_hash("s"))
    return (both.groupBy("hash_slug")
            .agg(F.countDistinct("s").cast("bigint").alias("variants"),
                 F.sum("is_card").cast("bigint").alias("cards"),
                 F.max("is_stored").alias("stored"))
            .filter(F.col("variants") > 1))


def athlete_history(wh: Warehouse) -> DataFrame:
    """Per athlete (stripped, lower-cased name) and distance: races, events, best time, first and last race.

    Results whose modality, event or date is missing are left out. A very
    active athlete is one group of a partially aggregated count, so it never
    gathers all of its rows in one task.
    """
    athlete = F.lower(tx.strip("athlete_name"))
    mod = wh.modality.select(F.col("id").alias("modality_id"), "distance")
    ev = wh.event.select(F.col("id").alias("event_id"), "date_id")
    date = wh.date.select(F.col("id").alias("date_id"), "date")
    return (wh.result.filter(F.col("athlete_name").isNotNull())
            .select(athlete.alias("athlete"), "modality_id", "event_id", "finish_time_us")
            .join(mod, "modality_id").join(ev, "event_id").join(date, "date_id")
            .groupBy("athlete", "distance")
            .agg(F.count(F.lit(1)).cast("bigint").alias("races"),
                 F.countDistinct("event_id").cast("bigint").alias("events"),
                 F.min("finish_time_us").alias("best_time_us"),
                 F.min("date").alias("first_race"),
                 F.max("date").alias("last_race")))


def category_growth(wh: Warehouse) -> DataFrame:
    """Per result category and race year: stored results and distinct athletes (stripped, lower-cased).

    Results whose category, event or date is missing are left out.
    """
    cat = wh.category.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    ev = wh.event.select(F.col("id").alias("event_id"), "date_id")
    date = wh.date.select(F.col("id").alias("date_id"), F.year("date").alias("year"))
    return (wh.result.select("category_id", "event_id", F.lower(tx.strip("athlete_name")).alias("athlete"))
            .join(cat, "category_id").join(ev, "event_id").join(date, "date_id")
            .groupBy("category", "year")
            .agg(F.count(F.lit(1)).cast("bigint").alias("results"),
                 F.countDistinct("athlete").cast("bigint").alias("athletes")))


def flat_results(wh: Warehouse) -> DataFrame:
    """Every stored result with its event, place, date, distance and category spelled out; null where a row is missing.

    Places are joined to events first, so the result table meets one table
    for all that its event says.
    """
    city = wh.city.select(F.col("id").alias("city_id"), F.col("name").alias("city"), "state_id")
    state = wh.state.select(F.col("id").alias("state_id"), "abbreviation")
    date = wh.date.select(F.col("id").alias("date_id"), F.col("date").alias("event_date"))
    event = (wh.event.select(F.col("id").alias("event_id"), "slug", F.col("name").alias("event_name"), "city_id", "date_id")
             .join(city, "city_id", "left").join(state, "state_id", "left").join(date, "date_id", "left"))
    modality = wh.modality.select(F.col("id").alias("modality_id"), "distance")
    category = wh.category.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return (wh.result.join(event, "event_id", "left").join(modality, "modality_id", "left").join(category, "category_id", "left")
            .select(F.col("id").alias("result_id"), "slug", "event_name", "event_date", "city", "abbreviation", "distance", "category",
                    "overall_pos", "bib_number", "athlete_name", "team", "pace_us", "finish_time_us", "gap_us"))
