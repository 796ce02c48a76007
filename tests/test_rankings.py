"""Places and records against plain loops. All athletes and times are made up."""

import datetime as dt
import os
import random
from collections import defaultdict

from finishline.operators import rankings
from finishline.plans import reports
from helpers import warehouse


def races(spark, n=400):
    """Results in six races on five days of two years, with few different times, so that many tie."""
    draw = random.Random(3)
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 1), dt.date(2025, 12, 31), dt.date(2026, 1, 1), dt.date(2026, 5, 5), dt.date(2024, 2, 2)]
    result = [(i, e := draw.randrange(1, 7), e, draw.choice([1, 2]), 1, None, draw.choice([" Ana", "ANA ", "Bia", "Caio", "Davi ", " ", "Eva"]), None, None,
               draw.choice([0, 59_000_000, 60_000_000, 61_000_000, 3_600_000_000, 3_599_999_999]), None) for i in range(n)]
    wh = warehouse(spark, date=[(i + 1, d, d.day, d.month, d.year, 1, False) for i, d in enumerate(days)],
                   event=[(i, f"e{i}", f"h{i}", "", 1, i, None) for i in range(1, 7)],
                   modality=[(i, i, 5 if i < 5 else 10, None) for i in range(1, 7)], result=result)
    return wh, days, [r for r in result if r[9] > 0]


def test_places_of_a_season(spark):
    wh, days, result = races(spark)
    best, events = defaultdict(lambda: defaultdict(list)), defaultdict(set)
    for r in result:
        if name := r[6].strip().lower():
            group = (days[r[1] - 1].year, 5 if r[1] < 5 else 10, r[3])
            best[group][name].append(r[9])
            events[group, name].add(r[1])
    expected = {(*g, name, len(events[g, name]), min(t), 1 + sum(min(o) < min(t) for o in times.values()))
                for g, times in best.items() for name, t in times.items()}
    found = list(map(tuple, rankings.season_ranking(wh).collect()))
    assert len(found) == len(expected) and set(found) == expected


def test_records_as_they_fell(spark):
    wh, days, result = races(spark, 60)
    expected = set()
    for distance in (5, 10):
        for category in (1, 2):
            last = None
            for day in sorted(set(days)):
                times = [(r[9], r[0]) for r in result if r[3] == category and days[r[1] - 1] == day and (r[1] < 5) == (distance == 5)]
                if times and (last is None or min(times)[0] < last):
                    expected.add((distance, category, day, *min(times), last and last - min(times)[0]))
                    last = min(times)[0]
    assert set(map(tuple, rankings.record_progression(wh).collect())) == expected


def test_publishing_again_repeats_nothing(spark, sf001, scratch):
    first = {tuple(r) for r in reports.publish_results(spark, sf001, scratch).collect()}
    again = reports.publish_results(spark, sf001, scratch)
    assert {tuple(r) for r in again.collect()} == first and again.count() == len(first)
    folders = os.listdir(os.path.join(scratch, "rows", "batch_id=2"))
    assert "event_year=2025" in folders and "event_state=SP" in os.listdir(os.path.join(scratch, "rows", "batch_id=2", "event_year=2025"))
