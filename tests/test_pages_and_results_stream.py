"""Pages and results in one stream: results wait for their events. Page flags are made up."""

import datetime as dt
import os
from finishline.streaming import pages_and_results as PR
from helpers import T0
from test_streams import run


def first_loads(pages, at_end):
    """When each page is first kept, by walking the crawl again at every landing."""
    due, times = {}, sorted({t for _, t, *_ in pages})
    ended = min((t for _, t, has, _ in pages if not has), default=None)
    for now in [t for t in times if ended is not None and t >= ended] or ([None] if at_end and ended is None else []):
        there = {n: (has, error) for n, t, has, error in pages if now is None or t <= now}
        n = 0
        while n in there and there[n] == (True, False):
            n += 1
        if not there.get(n, (True, False))[1]:
            due |= {i: now for i in range(n) if i not in due}
    return due


def test_pages_are_due_as_a_walk_at_every_landing_finds_them(spark):
    import random

    rng, rows, expected = random.Random(5), [], {True: set(), False: set()}
    for crawl in range(300):
        numbers = [n for n in range(rng.randint(1, 7)) if rng.random() < 0.95]
        pages = [(n, T0 + dt.timedelta(days=rng.randint(0, 6)), rng.random() < 0.8, rng.random() < 0.1) for n in numbers]
        rows += [(crawl, n, t, has, error, 1, n) for n, t, has, error in pages]
        for at_end in expected:
            expected[at_end] |= {(crawl, n, t) for n, t in first_loads(pages, at_end).items()}
    df = spark.createDataFrame(rows, "crawl_id long, page_num int, fetched_at timestamp, has_events boolean, is_error boolean, batch_id long, landing long")
    for at_end, due in expected.items():
        assert {(r.crawl_id, r.page_num, r.due) for r in PR.due_pages(df, at_end).collect()} == due
