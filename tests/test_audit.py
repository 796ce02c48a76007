"""Audits find seeded violations and nothing on a freshly loaded clean warehouse."""

# The warehouse rows below, violations included, are made up for the tests.

import datetime as dt

from finishline.operators import audit as A
from finishline.operators import load as L
from helpers import card, cards_df, warehouse

T = dt.datetime(2026, 1, 1)
D = dt.date(2024, 3, 10)


def tables(wh):
    return dict(wh.items())


def test_seeded_violations(spark):
    wh = warehouse(
        spark,
        state=[(1, "São Paulo", "SP"), (2, "São Paulo", "SPX")],
        city=[(1, None, 1), (2, "Santos", 9), (3, "Santos", 9)],
        date=[(1, D, 10, 3, 2024, 0, False)],
        event=[(1, "a", "h", "A", 1, 1, T), (2, "b", "h", "B", 77, 1, T)],
        modality=[(1, 1, 0, -5), (2, 1, 5, None)],
        category=[(1, "x" * 21)],
        result=[(1, 1, 2, 1, 0, None, "R", None, None, 1, None), (2, 1, 2, 1, 3, None, "S", None, None, 1, None)],
    )
    got = {(r["table_name"], r["row_id"], r["rule"]) for r in A.audit_warehouse(tables(wh)).collect()}
    expected = {
        ("wh_state", 2, "too_long:abbreviation"), ("wh_state", 1, "uq_state_name"), ("wh_state", 2, "uq_state_name"),
        ("wh_city", 1, "not_null:name"), ("wh_city", 2, "fk_city_state"), ("wh_city", 3, "fk_city_state"),
        ("wh_city", 2, "uq_city_state"), ("wh_city", 3, "uq_city_state"),
        ("wh_date", 1, "check:day_of_week"),
        ("wh_event", 1, "uq_event_hash"), ("wh_event", 2, "uq_event_hash"), ("wh_event", 2, "fk_event_city"),
        ("wh_modality", 1, "check:distance"), ("wh_modality", 1, "check:finishers"),
        ("wh_category", 1, "too_long:name"),
        ("wh_result", 1, "check:overall_pos"),
    }
    assert got == expected
    summary = {(r["table_name"], r["rule"]): (r["violations"], r["table_rows"])
               for r in A.audit_summary(A.audit_warehouse(tables(wh)), tables(wh)).collect()}
    assert summary[("wh_city", "fk_city_state")] == (2, 3)


def test_clean_after_load(spark):
    empty = warehouse(spark)
    rows = [card(1, "a", 2024, 3, 10, "São Paulo", "SP", [("5", 10), ("10", None), ("5", 3)]),
            card(2, "b", 2024, 3, 11, None, "XX", [("21", 1)]),
            card(3, "A", 2024, 3, 12, "Santos", "SP")]
    load = L.load_cards(cards_df(spark, rows), empty)
    after = {
        "state": load.state, "city": load.city_new, "date": load.dates.drop("is_new"),
        "event": load.event_new.select("id", "slug", "hash_slug", "name", "city_id", "date_id", "created_at"),
        "modality": load.modality_new.drop("hash_slug"), "category": empty.category, "result": empty.result,
    }
    assert A.audit_warehouse(after).count() == 0
