"""Entries that change from crawl to crawl, and stored events that fell behind. All rows are made up."""

import datetime as dt

from finishline.operators.listings import event_listing_history, stale_event_report
from helpers import T0, card, cards_df, page, pages_df, warehouse

SCHEMA = "crawl_id long, page_num int, card_pos int, slug string, name string, date string, city string, state string, total_finishers long"


def test_versions_follow_the_crawls_in_time(spark):
    entry = lambda crawl, name, place=(1, 1), slug="Run", n=None: (crawl, *place, slug, name, "2026-01-01", "Santos", "SP", n)
    cards = [entry(5, "A"), entry(3, "A", slug=" run "), entry(4, "B"), entry(1, "A"), entry(1, "Z", (1, 2)), entry(1, "Z", (2, 1)), entry(2, None),
             entry(6, None), entry(7, None, n=5), entry(7, "x", slug=" ")]
    # Crawl 9 lists other events only. Crawls 5 and 3 come first, at the same time.
    landed = pages_df(spark, [page(c, 1, fetched_at=T0 + dt.timedelta(days=d)) for c, d in
                              [(5, 0), (3, 0), (4, 1), (9, 2), (1, 3), (2, 4), (6, 5), (7, 6), (4, 9)]])
    found = event_listing_history(spark.createDataFrame(cards, SCHEMA), landed).orderBy("version").collect()
    assert [(r.version, r.first_crawl_id, r.last_crawl_id, r.crawls, r.name, r.total_finishers) for r in found] == [
        (1, 3, 5, 2, "A", None), (2, 4, 4, 1, "B", None), (3, 1, 1, 1, "A", None), (4, 2, 6, 2, None, None), (5, 7, 7, 1, None, 5)]


def test_every_kind_of_field_that_fell_behind(spark):
    import hashlib

    key = lambda slug: hashlib.md5(slug.encode()).hexdigest()
    day = dt.date(2026, 3, 10)
    stored = warehouse(
        spark, state=[(1, "São Paulo", "SP")], city=[(1, "Santos", 1), (2, None, 9)],
        date=[(1, day, 10, 3, 2026, 2, False)],
        event=[(1, "same", key("same"), "Corrida", 1, 1, None), (2, "old", key("old"), "", 2, 7, None), (3, "old", key("old"), "twin", 1, 1, None),
               (4, "blank", key("blank"), "Kept", 1, 1, None), (5, "unlisted", key("unlisted"), "x", 1, 1, None)],
        modality=[(1, 1, 5, 10), (2, 1, 5, 99), (3, 2, 5, None), (4, 2, 21, 7)])
    cards = [card(1, "same", 2026, 3, 10, "Santos", "SP", [("5", 10)]),
             card(2, "old", 2020, 1, 1, "Nowhere", "RJ", [("5", 1)], name="earlier"),
             card(3, "OLD ", 2026, 3, 11, "Ilhéus", "BA", [("5", 20), ("05", 30), ("10", 40), ("42", None), ("Kids", 3)], name="New"),
             card(4, "old", 2026, 2, 31, "Invalid", "SP", name="no such day"),
             card(5, "blank", 2026, 3, 10, " ", "XX", name=" ")]
    found = {(r.event_id, r.field, r.stored, r.listed, r.seq) for r in stale_event_report(cards_df(spark, cards), stored).collect()}
    assert found == {(2, "name", "", "New", 3), (2, "city", None, "Ilhéus", 3), (2, "state", None, "BA", 3), (2, "date", None, "2026-03-11", 3),
                     (2, "finishers:5", None, "30", 3), (2, "finishers:10", None, "40", 3)}
