"""Stored events whose gaps later listings fill. All rows are made up."""

import datetime as dt
import hashlib

from finishline.operators.completion import complete_stored_events
from finishline.operators.reports import event_catalog
from finishline.plans import reports
from finishline.sources import warehouse as W
from finishline.sources.tables import read_event_cards
from helpers import card, cards_df, warehouse


def test_only_gaps_are_filled_from_the_latest_card_that_has_a_value(spark):
    event = lambda i, slug, name, city, date: (i, slug, hashlib.md5(slug.encode()).hexdigest(), name, city, date, None)
    stored = warehouse(
        spark, state=[(1, "São Paulo", "SP"), (2, "Não informado", "XX")],
        city=[(1, "Santos", 1), (2, "Não informado", 1), (3, None, 2)], date=[(1, dt.date(2026, 3, 10), 10, 3, 2026, 2, True)],
        event=[event(1, "full", "Kept", 1, 1), event(2, "empty", "", 9, 3), event(3, "empty", None, 9, 3), event(4, "place", "x", 2, 1),
               event(5, "far", "x", 3, 1), event(6, "alone", "", 4, 2), event(7, "elsewhere", "x", 2, 1)],
        modality=[(1, 1, 5, 10), (2, 1, 10, None), (3, 2, 5, None), (4, 2, 5, None), (5, 2, 7, None), (6, 3, 5, None)])
    cards = [card(1, "full", 2026, 5, 1, "Rio", "RJ", [("5", 99), ("10", 20)], name="Other"),
             card(2, "full", 2026, 5, 1, "Rio", "RJ", [("10", 30), ("010", None)]),
             card(3, "empty", 2026, 4, 1, "Ilhéus", "BA", [("5", 7)], name="Old"),
             card(4, "EMPTY ", 2026, 4, 2, "Ilhéus", "XX", [("5", 8)], name="New"),
             card(5, "empty", 2026, 4, 3, None, "BA", name=" "),
             card(6, "empty", 2026, 2, 31, "No such day", "SP", [("5", 1)], name="No such day"),
             card(7, "place", 2026, 3, 10, "Santos", "SP"), card(8, "place", 2026, 3, 10, "Niterói", "RJ"),
             card(9, "far", 2026, 3, 10, "Niterói", "RJ"), card(10, "elsewhere", 2026, 3, 10, "Niterói", "RJ")]
    done = complete_stored_events(cards_df(spark, cards), stored)
    assert {tuple(r) for r in done.filled.collect()} == {(1, 1), (2, 5), (4, 1), (5, 1)}
    after = {r.event_id: (r.name, r.city, r.abbreviation, r.event_date, r.finishers) for r in event_catalog(done.warehouse).collect()}
    day = dt.date(2026, 3, 10)
    assert after == {1: ("Kept", "Santos", "SP", day, 30), 2: ("New", "Ilhéus", "BA", dt.date(2026, 4, 3), 16), 3: (None, None, None, None, None),
                     4: ("x", "Santos", "SP", day, None), 5: ("x", "Niterói", "RJ", day, None), 6: ("", None, None, None, None),
                     7: ("x", "Não informado", "SP", day, None)}
    assert {r.id: r.city_id for r in done.warehouse.event.collect()}[4] == 1
    assert complete_stored_events(cards_df(spark, cards), done.warehouse).filled.count() == 0


def test_completed_tables_have_no_gap_left_to_fill(spark, odd_dir, scratch):
    changed = reports.complete_stored_events(spark, odd_dir, scratch)
    assert changed.count() and changed.where("filled < 1").isEmpty()
    before, after = W.read_stored_tables(spark, odd_dir), W.read_warehouse(spark, scratch)
    for table in ("event", "modality"):
        assert sorted(r.id for r in after.table(table).select("id").collect()) == sorted(r.id for r in before.table(table).select("id").collect())
    assert complete_stored_events(read_event_cards(spark, odd_dir), after).filled.isEmpty()
