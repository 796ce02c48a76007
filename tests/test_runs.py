"""Jobs of several steps: each goes on from what the one before stored. All pages, events and athletes are made up."""

import datetime as dt
import os

import pytest

from finishline import schemas
from finishline.functions import text as tx
from finishline.plans import runs
from finishline.sources import warehouse as W
from helpers import card_html, page, warehouse


@pytest.fixture()
def landing(spark, scratch):
    """A function that writes landed tables, with an empty stored warehouse, and returns their folder."""

    def write(pages, results=()):
        for t, df in warehouse(spark, state=[(7, "São Paulo", "SP")]).items():
            df.write.mode("overwrite").parquet(os.path.join(scratch, "in", f"wh_{t}.parquet"))
        for name, rows, schema in (("listing_pages", pages, schemas.LISTING_PAGES), ("race_results", results, schemas.RACE_RESULTS)):
            spark.createDataFrame(list(rows), schema).write.mode("overwrite").parquet(os.path.join(scratch, "in", f"{name}.parquet"))
        return os.path.join(scratch, "in")

    return write


def day(month, n):
    return dt.datetime(2026, month, n, 23, 59)


def test_monthly_runs_go_on_where_the_last_one_stopped(spark, scratch, landing):
    pages = [
        # Crawl 2 ends in January, crawl 1 never does. Page 1 of crawl 2 lands late, in February.
        page(2, 0, html=card_html("a"), fetched_at=day(1, 1)), page(2, 2, fetched_at=day(1, 31)), page(1, 0, html=card_html("b"), fetched_at=day(1, 2)),
        page(2, 1, html=card_html("A") + card_html("late"), fetched_at=day(2, 1)),
        # Crawl 3 lists an event that an earlier run has stored.
        page(3, 0, html=card_html("a") + card_html("c"), fetched_at=day(4, 1)), page(3, 1, fetched_at=day(4, 2))]
    data, out = landing(pages), os.path.join(scratch, "out")
    assert runs.run_next_month(spark, data, out)
    events = lambda: {r.slug: r.id for r in W.read_warehouse(spark, os.path.join(out, "warehouse")).event.collect()}
    first = events()
    assert set(first) == {"a"}
    for _ in range(2):  # the second time, nothing is left to do
        found = {(r.hash_slug, r.run_month.month, r.crawl_id, r.page_num, r.card_pos) for r in runs.ingest_monthly_runs(spark, data, out).collect()}
        keys = {r.s: r.h for r in spark.createDataFrame([(s,) for s in ("a", "b", "c", "late")], "s string").select("s", tx.slug_hash("s").alias("h")).collect()}
        assert found == {(keys["a"], 1, 2, 0, 1), (keys["late"], 2, 2, 1, 2), (keys["b"], 4, 1, 0, 1), (keys["c"], 4, 3, 0, 2)}
        assert set(events()) == {"a", "b", "c", "late"} and events()["a"] == first["a"]


def test_cards_are_judged_in_one_run_only_unless_they_may_fare_better(spark, scratch, landing):
    """A stored state has the placeholder name until January's run gives it its own, so February's may give that name to XX."""
    pages = [page(1, 0, html=card_html("a") + card_html("b", info="Vila - XX") + card_html("never", d="45"), fetched_at=day(1, 1)), page(1, 1, fetched_at=day(1, 2)),
             page(2, 0, html=card_html("c"), fetched_at=day(2, 1)), page(2, 1, fetched_at=day(2, 2)), page(3, 0, fetched_at=day(3, 1))]
    data, out = landing(pages), os.path.join(scratch, "out")
    warehouse(spark, state=[(7, "Não informado", "SP")]).state.write.mode("overwrite").parquet(os.path.join(data, "wh_state.parquet"))
    assert sorted((r.run_month.month, r.crawl_id, r.card_pos) for r in runs.ingest_monthly_runs(spark, data, out).collect()) == [(1, 1, 1), (2, 1, 2), (2, 2, 1)]
    rejected = spark.read.parquet(os.path.join(out, "rejected")).select("batch_id", "slug", "outcome").collect()
    assert sorted(map(tuple, rejected)) == [(1, "b", "state_name_conflict"), (1, "never", "bad_date")]


def test_results_of_events_only_just_added(spark, scratch, landing):
    result = lambda seq, slug, bib, distance=5: (seq, slug, distance, "GERAL", 1, bib, "Ana", None, "05:00", "0:25:00", None, day(1, 1))
    data = landing([page(1, 0, html=card_html("new") + card_html("quiet"), fetched_at=day(1, 1)), page(1, 1, fetched_at=day(1, 2))],
                   [result(1, " NEW", "1"), result(2, "new", "2"), result(2, "new", "2"), result(3, "new", "1"), result(4, "new", "3", 42), result(5, "unknown", "1")])
    out = os.path.join(scratch, "out")
    counts = lambda: sorted(tuple(r)[1:] for r in runs.ingest_pages_and_results(spark, data, out).collect())
    assert counts() == [(True, 1, 0, 0), (True, 1, 2, 2)]
    assert counts() == [(False, 0, 0, 4)]
    wh = W.read_warehouse(spark, os.path.join(out, "warehouse"), base=W.read_stored_tables(spark, data))
    assert (wh.event.count(), wh.modality.count(), wh.result.count()) == (2, 2, 2)
