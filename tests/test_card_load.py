"""Loading a batch of cards: outcomes, the dimensions it adds, and reloading."""

# The warehouse rows and cards below are made up for the tests.

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from finishline.operators import load as L
from finishline.operators import validate as V
from finishline.sources import warehouse as W
from helpers import card, cards_df, warehouse

D = dt.date


def md5(s):
    return hashlib.md5(s.encode()).hexdigest()


@pytest.fixture(scope="module")
def stored(spark):
    return warehouse(
        spark,
        state=[(1, "São Paulo", "SP")],
        city=[(1, "São Paulo", 1)],
        date=[(1, D(2024, 3, 10), 10, 3, 2024, 7, True)],
        event=[(1, "antiga", md5("antiga"), "Antiga", 1, 1, dt.datetime(2025, 1, 1))],
        modality=[(1, 1, 5, 80)],
    )


SCENARIO = [
    card(1, "corrida-a", 2024, 3, 10, "São Paulo", "SP", [("5", 100), ("10", 50), ("5", None)]),
    card(2, " CORRIDA-A ", 2024, 2, 30, "Santos", "SP"),
    card(3, "   ", 2024, 3, 10, "Santos", "SP"),
    card(4, "corrida-b", 2023, 2, 30, "Niterói", "RJ"),
    card(5, "corrida-b", 2023, 2, 28, "", " rj "),
    card(6, "corrida-c", 2024, None, 5, "Santos", "SP"),
    card(7, "corrida-d", 2024, 4, 7, "Manaus", "AM", [("5", 10), ("0", 3)]),
    card(8, "corrida-e", 2024, 5, 1, None, None, [("x", 1), (None, 2), ("21", 7)]),
    card(9, "corrida-f", 2024, 5, 1, "Lisboa", "PO"),
    card(10, "antiga", 2024, 3, 10, "São Paulo", "SP", [("5", 999)]),
    card(11, "corrida-g", 2024, 6, 2, "Santos", "SP", [("40000", 1)]),
    card(12, "corrida-f", 2024, 5, 1, "Santos", "SP"),
    card(13, "corrida-h", 2024, 6, 2, "Santos", "SP", [("5", -1), ("5", 9)]),
]
EXPECTED = ["inserted", "duplicate", "blank_slug", "bad_date", "inserted", "bad_date", "bad_modality",
            "inserted", "state_name_conflict", "duplicate", "bad_modality", "inserted", "bad_modality"]


@pytest.fixture(scope="module")
def loaded(spark, stored):
    return L.load_cards(cards_df(spark, SCENARIO + SCENARIO[:3]), stored)


def test_outcomes(loaded):
    rows = sorted(loaded.outcomes.collect(), key=lambda r: r["seq"])
    assert [r["outcome"] for r in rows] == EXPECTED
    assert [r["modalities_written"] for r in rows][:8] == [3, 0, 0, 0, 0, 0, 0, 1]
    assert loaded.owner_code() == "NI"


def test_summary(loaded):
    s = L.load_summary(loaded.outcomes).first()
    assert (s["inserted"], s["skipped"]) == (4, 9)


def test_tables_after_load(spark, stored, loaded, scratch):
    loc = os.path.join(scratch, "wh")
    W.write_batch(spark, loc, 1, loaded.changes())
    wh = W.read_warehouse(spark, loc, base=stored)
    assert sorted(r["abbreviation"] for r in wh.state.collect()) == ["NI", "RJ", "SP"]
    assert {r["name"] for r in wh.state.collect()} == {"São Paulo", "Rio de Janeiro", "Não informado"}
    cities = wh.city.join(wh.state.select(F.col("id").alias("state_id"), "abbreviation"), "state_id")
    assert sorted((r["name"], r["abbreviation"]) for r in cities.collect()) == [
        ("Não informado", "NI"), ("Não informado", "RJ"), ("Santos", "SP"), ("São Paulo", "SP")]
    dates = {r["date"]: r for r in wh.date.collect()}
    assert sorted(dates) == [D(2023, 2, 28), D(2024, 3, 10), D(2024, 5, 1)]
    assert dates[D(2024, 3, 10)]["is_holiday"] is True
    assert dates[D(2024, 5, 1)]["day_of_week"] == 3
    assert wh.event.count() == 5
    mods = {(r["event_id"], r["distance"]): r["finishers"] for r in wh.modality.collect()}
    assert len(mods) == 4
    ev = {r["slug"]: r["id"] for r in wh.event.collect()}
    assert mods[(ev["antiga"], 5)] == 80
    assert mods[(ev["corrida-a"], 5)] is None and mods[(ev["corrida-a"], 10)] == 50
    assert mods[(ev["corrida-e"], 21)] == 7
    ids = [r["id"] for r in wh.event.collect()]
    assert len(set(ids)) == 5 and min(i for i in ids if i != 1) > 1

    again = L.load_cards(cards_df(spark, SCENARIO), wh)
    assert L.load_summary(again.outcomes).first()["inserted"] == 0
    assert {r["outcome"] for r in again.outcomes.filter(F.col("seq").isin(1, 5, 8, 12)).collect()} == {"duplicate"}


def test_bad_text_limits(spark, stored):
    long_city = "c" * 150
    rows = [card(1, "s" * 255, 2024, 1, 1, long_city, "SP"),
            card(2, "t" * 256, 2024, 1, 1, "x", "SP"),
            card(3, "u", 2024, 1, 1, "c" * 151, "SP"),
            card(4, "v", 2024, 1, 1, "x", "SP", name="n" * 256),
            card(5, "w", 2024, 1, 1, "x", "SP", name="a\u0000b"),
            card(6, "y", 2024, 1, 1, "x", "SP", name="n" * 255)]
    got = {r["seq"]: r["reason"] for r in V.prepare_cards(cards_df(spark, rows)).collect()}
    assert got == {1: None, 2: "bad_text", 3: "bad_text", 4: "bad_text", 5: "bad_text", 6: None}


def test_no_stored_owner_takes_first_unknown_code(spark):
    empty = warehouse(spark)
    rows = [card(1, "a", 2024, 1, 1, "x", "XX", crawl_id=1),
            card(2, "b", 2024, 1, 1, "x", "ZZ"),
            card(3, "c", 2024, 1, 1, "x", None),
            card(4, "d", 2024, 1, 1, "x", "SP")]
    load = L.load_cards(cards_df(spark, rows), empty)
    assert load.owner_code() == "XX"
    got = {r["seq"]: r["outcome"] for r in load.outcomes.collect()}
    assert got == {1: "inserted", 2: "state_name_conflict", 3: "state_name_conflict", 4: "inserted"}


def test_repartitioning_changes_nothing(spark, stored):
    df = cards_df(spark, SCENARIO)
    a = sorted(tuple(r) for r in L.load_cards(df, stored).outcomes.collect())
    b = sorted(tuple(r) for r in L.load_cards(df.repartition(7), stored).outcomes.collect())
    assert a == b


def test_loading_in_two_batches_equals_one(spark, stored, scratch):
    first, second = SCENARIO[:6], SCENARIO[6:]
    loc = os.path.join(scratch, "two")
    one = L.load_cards(cards_df(spark, first), stored)
    W.write_batch(spark, loc, 1, one.changes())
    two = L.load_cards(cards_df(spark, second), W.read_warehouse(spark, loc, base=stored))
    W.write_batch(spark, loc, 2, two.changes())
    split = one.outcomes.unionByName(two.outcomes)
    both = L.load_cards(cards_df(spark, SCENARIO), stored).outcomes
    assert sorted((r["seq"], r["outcome"]) for r in split.collect()) == sorted(
        (r["seq"], r["outcome"]) for r in both.collect())
    wh = W.read_warehouse(spark, loc, base=stored)
    assert sorted(r["hash_slug"] for r in wh.event.collect()) == sorted(
        [md5("antiga")] + [r["hash_slug"] for r in both.filter("outcome = 'inserted'").collect()])


def test_folding_unknown_codes_avoids_conflicts(spark, stored):
    rows = [card(1, "p", 2024, 1, 1, "x", "XX"), card(2, "q", 2024, 1, 2, "y", "PO")]
    got = {r["seq"]: r["outcome"] for r in L.load_cards(cards_df(spark, rows), stored,
                                                         fold_unknown_states=True).outcomes.collect()}
    assert got == {1: "inserted", 2: "inserted"}
