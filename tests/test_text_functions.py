"""Field rules of card parsing, checked on hand-written vectors."""

import pytest
from pyspark.sql import functions as F

from finishline.functions import text as tx
from finishline.operators import cards as X


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("a  b", "a b"),
    ("  a\tb \n", "a b"),
    ("a\u001fb", "a b"),
    ("a\u0085b", "a b"),
    ("a​b", "a​b"),
    ("", ""),
    (None, None),
])
def test_norm(spark, raw, expected):
    assert one(spark, tx.norm("v"), raw) == expected


@pytest.mark.parametrize("href,slug", [
    ("/evento/a-b/", "a-b"), ("/evento/", "evento"), ("/evento/a/resultados", "resultados"),
    ("/evento/a/?x=1", "?x=1"), ("/evento/a#t", "a#t"),
])
def test_slug(spark, href, slug):
    assert one(spark, X.card_slug("v"), href) == slug


@pytest.mark.parametrize("raw,value", [("07", 7), ("+7", 7), ("2.024", None), ("12.0", None), ("", None),
                                       ("99999999999", None), ("-3", -3)])
def test_parse_int(spark, raw, value):
    assert one(spark, tx.parse_int(tx.norm("v")), raw) == value


@pytest.mark.parametrize("raw,abbr,month", [("FEV", "fev", 2), ("fev.", "fev.", None), ("Feb", "feb", None),
                                            (" dez ", "dez", 12)])
def test_month(spark, raw, abbr, month):
    row = spark.createDataFrame([(raw,)], "month_text string").select(
        X.card_date_columns()["month_abbr"].alias("a"), X.card_date_columns()["month"].alias("m")).first()
    assert (row["a"], row["m"]) == (abbr, month)


@pytest.mark.parametrize("y,m,d,text", [(2023, 2, 30, "2023-02-30"), (24, 3, 1, "0024-03-01"),
                                        (2024, None, 5, None)])
def test_iso_date_text(spark, y, m, d, text):
    df = spark.createDataFrame([(y, m, d)], "y int, m int, d int")
    assert df.select(tx.iso_date_text("y", "m", "d").alias("r")).first()["r"] == text


@pytest.mark.parametrize("info,city,state", [
    ("Ji-Paraná - RO", "Ji-Paraná", "RO"),
    ("JI-PARANÁ - RO", "JI", "PA"),
    ("Lisboa - PORTUGAL", "Lisboa", "PO"),
    ("Natal - rn", None, None),
    ("Natal – RN", None, None),
    ("- SP", None, None),
    ("São Paulo - SP&nbsp;| 1.234 concluintes", "São Paulo", "SP"),
    ("Santos   -SP", "Santos", "SP"),
])
def test_location(spark, info, city, state):
    cols = X.card_location_columns()
    row = spark.createDataFrame([(info,)], "info_text string").select(
        cols["city"].alias("c"), cols["state"].alias("s")).first()
    assert (row["c"], row["s"]) == (city, state)


@pytest.mark.parametrize("info,count", [
    ("X - SP | 1.234 concluintes", 1234), ("| 1.5 concluintes", 15), ("| 1,234 concluintes", None),
    ("| 1 concluinte", None), ("| 9 Concluintes", None), ("| . concluintes", None),
    ("sem local | 12 concluintes", 12), ("| 99999999999999999999 concluintes", None),
])
def test_total_finishers(spark, info, count):
    row = spark.createDataFrame([(info,)], "info_text string").select(X.card_total_finishers().alias("r")).first()
    assert row["r"] == count


@pytest.mark.parametrize("text,km", [
    ("5K", "5"), ("10 k", "10"), ("05k", "05"), ("0k", "0"), ("21.1K", "1"), ("42,195k", "195"),
    ("5k 10k", "5"), ("5km", None), ("4x5k", None), ("5ké", None), ("Kids", None),
])
def test_km(spark, text, km):
    assert one(spark, tx.km_in(tx.norm("v")), text) == km


def test_distances_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["5K | 1.000 concluintes", "10 k", "Kids", "5k | 3 concluintes"],)],
                               "kms_texts array<string>")
    cols = X.card_distance_columns()
    row = df.select(cols["distances"].alias("d"), cols["finishers"].alias("f")).first()
    assert row["d"] == ["5", "10", "5"]
    assert row["f"] == [1000, None, 3]
    empty = spark.createDataFrame([(["Kids"],)], "kms_texts array<string>").select(
        cols["distances"].alias("d"), cols["finishers"].alias("f")).first()
    assert empty["d"] is None and empty["f"] is None


@pytest.mark.parametrize("state,abbr,name", [(" rj ", "RJ", "Rio de Janeiro"), (None, "NI", "Não informado"),
                                             ("SPX", "NI", "Não informado"), ("PO", "PO", "Não informado")])
def test_state_placeholders(spark, state, abbr, name):
    df = spark.createDataFrame([(state,)], "state string")
    a = tx.state_abbreviation("state")
    row = df.select(a.alias("a"), tx.state_name(a).alias("n")).first()
    assert (row["a"], row["n"]) == (abbr, name)


def test_slug_hash_ignores_case_and_outer_space(spark):
    df = spark.createDataFrame([("corrida-a",), (" CORRIDA-A ",), ("corrida -a",), ("   ",), (None,)], "slug string")
    hashes = [r["h"] for r in df.select(tx.slug_hash("slug").alias("h")).collect()]
    assert hashes[0] == hashes[1] == "5a7444315e6e98ca69ef5527f9158b6f"
    assert hashes[2] != hashes[0]
    assert hashes[3] is None and hashes[4] is None


def test_calendar_date_bounds(spark):
    df = spark.createDataFrame([(2024, 2, 29), (2023, 2, 29), (0, 1, 1), (10000, 1, 1), (2024, 4, 31),
                                (2024, 13, 1), (1, 1, 1)], "y int, m int, d int")
    got = [r["r"] for r in df.select(tx.calendar_date("y", "m", "d").alias("r")).collect()]
    assert [g.isoformat() if g else None for g in got] == [
        "2024-02-29", None, None, None, None, None, "0001-01-01"]
