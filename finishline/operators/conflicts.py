"""Results whose place contradicts their time.

Counting, for every runner of a race, the rivals who are ahead but slower or
behind but faster is a comparison of all pairs. Here the race is cut into
ranges of places and ranges of times, a grid. Rivals in another range of both
are counted by the cell, whole cells at a time. Only those that share a range
with the runner are looked at one by one, in groups of bounded size.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.session import checkpoint

#: Races of up to so many results are one range.
SMALL_RACE = 5_000
#: Ranges that a larger race is cut into.
RANGES = 200
#: Results, on average, that are looked at in one go. Most races have a few, and a call for each would take longer than the work.
AT_ONCE = 10_000


def _contradictions(place: np.ndarray, time: np.ndarray) -> np.ndarray:
    """For each entry, how many others are smaller in one value and larger in the other. Equal values never count."""
    found = np.zeros(len(place), np.int64)
    for sign in (1, -1):  # rivals ahead who are slower, then rivals behind who are faster
        order = np.argsort(sign * place, kind="stable")
        values, times = (sign * place)[order], (sign * time)[order].tolist()
        seen: list[int] = []
        for same in np.split(np.arange(len(order)), np.flatnonzero(np.diff(values)) + 1):
            for i in same:
                found[order[i]] += len(seen) - bisect.bisect_right(seen, times[i])
            for i in same:
                bisect.insort(seen, times[i])
    return found


def _range_of(value: str, cuts: str) -> Column:
    """The number of cuts that lie below the value: equal values are always in one range."""
    return F.size(F.filter(cuts, lambda cut: cut < F.col(value)))


def _within(rows: pd.DataFrame) -> pd.DataFrame:
    """Contradictions within each range, for several ranges at once.

    Ranges are put one after the other, in place and in time alike, so results of different ranges never contradict.
    """
    before = rows.groupby(["modality_id", "range"], sort=False).ngroup().to_numpy() * len(rows)
    place, time = (before + np.unique(rows[c].to_numpy(), return_inverse=True)[1] for c in ("place", "time"))
    return pd.DataFrame({"id": rows.id, "conflicts": _contradictions(place, time) * rows.sign.iloc[0]})


def _between(cells: pd.DataFrame) -> pd.DataFrame:
    """For each cell of a race, how many results lie in cells ahead but slower, or behind but faster."""
    grid = np.zeros((RANGES + 2, RANGES + 2), np.int64)
    places, times = cells.places.to_numpy() + 1, cells.times.to_numpy() + 1
    grid[places, times] = cells.n
    sums = grid.cumsum(axis=0).cumsum(axis=1)
    ahead_slower = sums[places - 1, -1] - sums[places - 1, times]
    behind_faster = sums[-1, times - 1] - sums[places, times - 1]
    return cells[["modality_id", "places", "times"]].assign(others=ahead_slower + behind_faster)


def result_order_conflicts(result: DataFrame) -> DataFrame:
    """Results with a place and a time that contradict those of others in the same race, and how many they contradict.

    A range that consists of one value has no contradictions within, however
    many results share it, so it is never gathered.
    """
    rows = result.where("overall_pos > 0 and finish_time_us > 0").select(
        "id", "modality_id", F.col("overall_pos").cast("bigint").alias("place"), F.col("finish_time_us").alias("time"))
    shares = [i / RANGES for i in range(1, RANGES)]
    cuts = lambda c: F.when(F.count("*") > SMALL_RACE, F.array_distinct(F.percentile_approx(c, shares, 10 * RANGES))).otherwise(F.array().cast("array<bigint>"))
    races = rows.groupBy("modality_id").agg(cuts("place").alias("place_cuts"), cuts("time").alias("time_cuts"))
    placed = checkpoint(rows.join(races, "modality_id").select(
        "id", "modality_id", "place", "time", _range_of("place", "place_cuts").alias("places"), _range_of("time", "time_cuts").alias("times"),
        (F.size("place_cuts") > 0).alias("cut")))
    cells = placed.where("cut").groupBy("modality_id", "places", "times").agg(F.count("*").alias("n"))
    between = cells.groupBy("modality_id").applyInPandas(_between, "modality_id long, places int, times int, others long")

    groups, calls = [], 1 + placed.count() // AT_ONCE
    for sign, by in ((1, ["places"]), (1, ["times"]), (-1, ["places", "times"])):  # what shares both ranges was counted twice
        key = ["modality_id", *by]
        near = placed if by == ["places"] else placed.where("cut")  # a race that is one range is looked at once
        mixed = near.groupBy(*key).agg(F.min("place").alias("p"), F.max("place").alias("q"), F.min("time").alias("t"), F.max("time").alias("u"))
        several = mixed.where("p < q and t < u").select(*key)
        groups.append(near.join(several, key, "left_semi")
                      .select("id", "modality_id", "place", "time", F.struct(*by).cast("string").alias("range"), F.lit(sign).alias("sign"))
                      .groupBy(F.pmod(F.xxhash64("modality_id", "range"), F.lit(calls))).applyInPandas(_within, "id long, conflicts long"))
    near = groups[0].unionByName(groups[1]).unionByName(groups[2])
    far = placed.join(between.where("others > 0"), ["modality_id", "places", "times"]).select("id", F.col("others").alias("conflicts"))
    counts = near.unionByName(far).groupBy("id").agg(F.sum("conflicts").alias("conflicts")).where("conflicts > 0")
    return result.join(counts, "id").select("id", "modality_id", "overall_pos", "finish_time_us", "conflicts").withColumnRenamed("id", "result_id")
