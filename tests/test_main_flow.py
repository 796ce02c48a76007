"""The whole ingestion over hand-built pages: expected outcomes, stored tables, and nothing new the second time."""

# All pages, races and places below are made up for the tests.

import os

import pytest

from finishline.plans import ingest
from finishline.sources import warehouse as W
from helpers import card_html, page, pages_df, warehouse

END = "<html>nada</html>"


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Crawl 1 lands page 1 twice and goes on after its end; crawl 2 has an error on page 2."""
    folder = str(tmp_path_factory.mktemp("landed"))
    rows = [
        page(1, 0, html=card_html("zero")),
        page(1, 1, html=card_html("um", title="Corrida Um") + card_html("um") + card_html("ruim", d="32")),
        page(1, 1, html=card_html("um", title="Corrida Um") + card_html("um") + card_html("ruim", d="32")),
        page(1, 2, html=card_html("dois", info="Recife - PE&nbsp;| 7 concluintes", kms=("5K | 3 concluintes", "10K | 4 concluintes"))),
        page(1, 3, html=card_html("tres")),
        page(1, 4, html=END),
        page(1, 5, html=card_html("depois")),
        page(2, 0, html=card_html("outro")),
        page(2, 1, html=card_html("UM") + card_html("velho") + card_html("novo")),
        page(2, 2, status=500, html="<html>erro</html>"),
        page(2, 3, html=END),
    ]
    pages_df(spark, rows).write.parquet(os.path.join(folder, "listing_pages.parquet"))
    stored = warehouse(spark, state=[(1, "São Paulo", "SP")], city=[(5, "Santos", 1)],
                       event=[(7, "velho", "84a5cfcd07c4bc07db15dd2a5ff6ad83", "Velho", 5, 1, None)])
    hashed = stored.event.selectExpr("id", "slug", "md5(slug) as hash_slug", "name", "city_id", "date_id", "created_at")
    for name, table in stored.replace(event=hashed).items():
        table.write.parquet(os.path.join(folder, f"wh_{name}.parquet"))
    return folder


def outcomes(df):
    return sorted((r.crawl_id, r.page_num, r.slug, r.outcome, r.modalities_written) for r in df.collect())


def test_bounded_crawl(spark, landed):
    assert outcomes(ingest.ingest_bounded_crawl(spark, landed)) == [
        (1, 1, "ruim", "bad_date", 0), (1, 1, "um", "inserted", 1), (1, 2, "dois", "inserted", 2),
        (2, 1, "UM", "duplicate", 0), (2, 1, "novo", "inserted", 1), (2, 1, "velho", "duplicate", 0)]


def test_full_crawl(spark, landed):
    assert outcomes(ingest.ingest_full_crawl(spark, landed)) == [
        (1, 0, "zero", "inserted", 1), (1, 1, "ruim", "bad_date", 0), (1, 1, "um", "inserted", 1),
        (1, 2, "dois", "inserted", 2), (1, 3, "tres", "inserted", 1)]


def test_preview(spark, landed):
    rows = sorted(ingest.preview_first_cards(spark, landed).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], r.slug, r.city, r.state, r.date_text) for r in rows] == [
        (1, "um", "Santos", "SP", "10/3/2024"), (2, "ruim", "Santos", "SP", "32/3/2024"), (3, "dois", "Recife", "PE", "10/3/2024"),
        (4, "UM", "Santos", "SP", "10/3/2024"), (5, "velho", "Santos", "SP", "10/3/2024"), (6, "novo", "Santos", "SP", "10/3/2024")]


def test_written_tables_and_second_run(spark, landed):
    stored = W.read_stored_tables(spark, landed)
    cards = ingest.extract_events(spark, landed)
    _, out = ingest.run_card_load(spark, cards, stored, "first-run")
    after = W.read_warehouse(spark, os.path.join(out, "warehouse"), base=stored)
    assert {r.slug for r in after.event.collect()} == {"velho", "zero", "um", "dois", "tres", "depois", "outro", "novo"}
    assert {r.name for r in after.city.collect()} == {"Santos", "Recife"}
    assert sorted(r.distance for r in after.modality.collect()) == [5] * 7 + [10]
    again, _ = ingest.run_card_load(spark, cards, after, "second-run")
    assert {r.outcome for r in again.outcomes.collect()} == {"duplicate", "bad_date"}
    assert again.event_new.count() == again.modality_new.count() == again.city_new.count() == 0
