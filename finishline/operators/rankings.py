"""Athletes and records over all stored races.

No task sorts a whole season or the whole history of a distance: what is
compared is counted or reduced first, in parts, so that the windows at the
end see a row for each time or day instead of one for each athlete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finishline.functions import text as tx
from finishline.sources.warehouse import Warehouse

#: Times are counted by ranges of a minute, in microseconds.
MINUTE_US = 60_000_000


def athlete_name(column: str = "athlete_name") -> Column:
    """An athlete's name without outer white space and case."""
    return F.lower(tx.strip(column))


def dated_results(wh: Warehouse) -> DataFrame:
    """Stored results with a finish time, and the distance and date of their race; results missing one are left out."""
    modality = wh.modality.select(F.col("id").alias("modality_id"), "distance")
    event = wh.event.select(F.col("id").alias("event_id"), "date_id")
    date = wh.date.select(F.col("id").alias("date_id"), "date")
    return (wh.result.where("finish_time_us > 0").select("id", "event_id", "modality_id", "category_id", "athlete_name", "finish_time_us")
            .join(modality, "modality_id").join(event, "event_id").join(date, "date_id"))


def season_ranking(wh: Warehouse) -> DataFrame:
    """Every athlete's place by best time, per year, distance and category; equal times share a place.

    Athletes are counted per time. The places before a time are those of all
    earlier minutes and of earlier times in its own minute.
    """
    group = ["year", "distance", "category_id"]
    best = (dated_results(wh).select(F.year("date").alias("year"), "distance", "category_id", athlete_name().alias("athlete"), "event_id", "finish_time_us")
            .where("athlete <> ''").groupBy(*group, "athlete")
            .agg(F.count_distinct("event_id").alias("races"), F.min("finish_time_us").alias("best_us")))
    times = best.groupBy(*group, "best_us").agg(F.count("*").alias("n")).withColumn("minute", F.floor(F.col("best_us") / MINUTE_US))
    earlier = lambda *by: Window.partitionBy(*group, *by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    before = times.groupBy(*group, "minute").agg(F.sum("n").alias("n")).select(
        *group, "minute", F.coalesce(F.sum("n").over(earlier("minute")), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("n").over(earlier("minute", "best_us")), F.lit(0))
    places = times.withColumn("within", within).join(before, [*group, "minute"]).select(
        *group, "best_us", (F.col("before") + F.col("within") + 1).alias("place"))
    return best.join(places, [*group, "best_us"]).select(*group, "athlete", "races", "best_us", "place")


def record_progression(wh: Warehouse) -> DataFrame:
    """The days on which a distance and category got a new record, with the result that set it and its lead over the last one.

    Each day's best is found first, so a record's history is a row a day.
    """
    group = ["distance", "category_id"]
    days = dated_results(wh).groupBy(*group, F.col("date").alias("record_date")).agg(
        F.min(F.struct("finish_time_us", "id")).alias("best")).select(*group, "record_date", F.col("best.finish_time_us").alias("record_us"),
                                                                      F.col("best.id").alias("result_id"))
    earlier = Window.partitionBy(*group).orderBy("record_date").rowsBetween(Window.unboundedPreceding, -1)
    last = days.withColumn("last_us", F.min("record_us").over(earlier))
    return last.where("last_us is null or record_us < last_us").select(
        *group, "record_date", "record_us", "result_id", (F.col("last_us") - F.col("record_us")).alias("improvement_us"))


def course_difficulty(wh: Warehouse) -> DataFrame:
    """How slow each race is: the mean, over its athletes, of their time by what they take elsewhere over the distance.

    Elsewhere is the mean of their best times in all other races of the
    distance, from their sum and number. Athletes without another race don't
    count; races without an athlete who counts are left out.
    """
    race = wh.modality.select(F.col("id").alias("modality_id"), F.col("event_id").alias("race_event_id"), "distance")
    times = (wh.result.where("finish_time_us > 0").select("modality_id", athlete_name().alias("athlete"), "finish_time_us")
             .where("athlete <> ''").groupBy("modality_id", "athlete").agg(F.min("finish_time_us").alias("time")).join(race, "modality_id"))
    career = times.groupBy("distance", "athlete").agg(F.sum("time").alias("all_time"), F.count("*").alias("races")).where("races > 1")
    expected = (F.col("all_time") - F.col("time")) / (F.col("races") - 1)
    return (times.join(career, ["distance", "athlete"]).groupBy("modality_id", F.col("race_event_id").alias("event_id"), "distance")
            .agg(F.count("*").alias("athletes"), F.avg(F.col("time") / expected).alias("difficulty")))
