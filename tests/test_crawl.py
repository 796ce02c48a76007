"""Crawl cut-off: bounded and full walks over landed pages."""

# The crawls and pages below are made up for the tests.

import pytest

from finishline.operators import crawl as P
from finishline.sources.pages import scan_landed_pages
from helpers import card_html, page, pages_df

E = card_html("x")


def scenario(spark, crawl_id, marks):
    rows = []
    for n, m in enumerate(marks):
        if m == "E":
            rows.append(page(crawl_id, n, 200, E))
        elif m == "-":
            rows.append(page(crawl_id, n, 200, "<html>nada</html>"))
        elif m == "?":
            continue
        else:
            rows.append(page(crawl_id, n, int(m), "<html>erro</html>"))
    return rows


CASES = [
    (["E", "E", "E", "E", "-"], [1, 2, 3], [0, 1, 2, 3]),
    (["E", "E", "-", "E", "-"], [1], [0, 1]),
    (["E", "E", "500", "E", "-"], [1], []),
    (["-", "E", "E", "-", "-"], [1, 2], []),
    (["E", "E", "-", "500", "-"], [1], [0, 1]),
    (["E", "E", "?", "E", "-"], [1], [0, 1]),
    (["?", "E", "E", "-"], [1, 2], []),
    (["E", "E", "E"], [1, 2], [0, 1, 2]),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = []
    for i, (marks, _, _) in enumerate(CASES):
        rows += scenario(spark, i, marks)
    return scan_landed_pages(pages_df(spark, rows))


def kept(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["crawl_id"], []).append(r["page_num"])
    return {k: sorted(v) for k, v in out.items()}


def test_bounded_three_pages(pages):
    got = kept(P.crawl_bounded(pages, 3))
    assert {i: got.get(i, []) for i in range(len(CASES))} == {i: c[1] for i, c in enumerate(CASES)}


def test_full(pages):
    got = kept(P.crawl_full(pages))
    assert {i: got.get(i, []) for i in range(len(CASES))} == {i: c[2] for i, c in enumerate(CASES)}


def test_walk_reasons(pages):
    walk = {r["crawl_id"]: (r["stop_page"], r["stop_reason"]) for r in P.crawl_walk(pages, 1).collect()}
    assert walk[0] == (4, "no_events")
    assert walk[2] == (2, "http_error")
    assert walk[5] == (2, "missing_page")
    assert walk[7] == (None, None)


def test_repeated_landing_keeps_earliest(spark):
    import datetime as dt
    t = dt.datetime(2026, 5, 1)
    rows = [page(9, 1, 500, "late error", t + dt.timedelta(hours=1)), page(9, 1, 200, E, t),
            page(9, 1, 200, E, t), page(9, 2, 200, "b", t), page(9, 2, 200, "a", t), page(9, 2, 200, None, t)]
    got = {(r["page_num"]): (r["status"], r["html"]) for r in scan_landed_pages(pages_df(spark, rows)).collect()}
    assert got == {1: (200, E), 2: (200, "a")}


def test_url_page_number(spark):
    rows = [(1, 1, "https://h/x?page=7&y=1", 200, None, ""), (1, 2, "https://h/x?y=1", 200, None, ""),
            (1, 3, "https://h/x?page=abc", 200, None, "")]
    from finishline import schemas
    df = spark.createDataFrame(rows, schemas.LISTING_PAGES)
    got = {r["page_num"]: r["url_page"] for r in scan_landed_pages(df).collect()}
    assert got == {1: 7, 2: None, 3: None}
