"""Render known cards as listing HTML, extract them back, and compare field by field.

The expected values come straight from the generated fields, never from
parsing, so the extraction path is checked end to end (including repeated
image links, comments, odd white space and crawl cut-offs).
"""

# The listing pages generated below are made up for the tests.

import random

import pytest

from finishline.operators import cards as X
from finishline.operators import crawl as P
from finishline.schemas import MONTHS
from finishline.sources.pages import scan_landed_pages
from helpers import page, pages_df

BASE = "https://corridas.example"
CITIES = [("São Paulo", "SP"), ("Ji-Paraná", "RO"), ("Rio  de\tJaneiro", "RJ"), ("Natal", "rn")]


def make_card(rng, k):
    slug = f"corrida-{k}" if k % 7 else f"CORRIDA-{k}"
    name = rng.choice(["Corrida  da Ponte", "Night Run", "Maratona\nAzul", ""])
    y, d = rng.randint(2018, 2026), rng.randint(1, 32)
    m = rng.choice(MONTHS + ["xxx", "FEV"])
    city, uf = rng.choice(CITIES)
    total = rng.choice([None, 5, 1234, 2000000])
    kms = rng.sample([("5K", 100), ("10 k", None), ("21.1K", 7), ("5km", 3), ("Kids", None), ("05k", 1200)],
                     rng.randint(0, 3))
    info = f"{city} - {uf}" + (f"&nbsp;| {total:,} concluintes".replace(",", ".") if total else "")
    kms_html = "".join(
        f'<div class="kms">{km}' + (f" | {f:,} concluintes".replace(",", ".") if f is not None else "") + "</div>"
        for km, f in kms)
    html = (f'<a href="/evento/{slug}/" class="card"><div class="card-header"><span>{y}</span></div>'
            f'<div class="card-body"><span class="fw-bold fs-5">{d:02d}</span> '
            f'<span class="fw-bold fs-6">{m}</span><h2 class="h5">{name}</h2>'
            f'<p class="h6 mb-1 small">{info}</p>{kms_html}</div></a>')
    if k % 5 == 0:
        html += f'<a href="/evento/{slug}/"><img src="x.png"></a><!-- <a href="/evento/ghost/"> -->'
    month = MONTHS.index(m.lower()) + 1 if m.lower() in MONTHS else None
    clean_city = " ".join(city.split())
    loc_ok = uf.isupper()
    kept = [(km, f) for km, f in kms if km in ("5K", "10 k", "21.1K", "05k")]
    label = {"5K": "5", "10 k": "10", "21.1K": "1", "05k": "05"}
    expected = {
        "url": f"{BASE}/evento/{slug}/", "slug": slug, "name": " ".join(name.split()),
        "year": y, "day": d, "month": month, "month_abbr": m.lower(),
        "date": f"{y:04d}-{month:02d}-{d:02d}" if month else None,
        "city": clean_city if loc_ok else None, "state": uf if loc_ok else None,
        "total_finishers": total,
        "distances": [label[k] for k, _ in kept] or None,
        "finishers": [f for _, f in kept] or None,
    }
    return html, expected


@pytest.fixture(scope="module")
def landed(spark):
    rng = random.Random(7)
    rows, expected, counts = [], {}, {}
    k = 0
    for crawl in range(3):
        for p in range(4):
            parts = []
            n = rng.randint(1, 6) if p < 3 else 0
            for pos in range(1, n + 1):
                html, exp = make_card(rng, k)
                k += 1
                parts.append(html)
                expected[(crawl, p)] = expected.get((crawl, p), []) + [exp]
            counts[(crawl, p)] = n
            rows.append(page(crawl, p, 200, "<html><body>" + "\n".join(parts) + "</body></html>"))
    return pages_df(spark, rows), expected, counts


def test_extract_events_round_trip(spark, landed):
    df, expected, _ = landed
    got = {}
    for r in X.extract_events(scan_landed_pages(df), BASE).orderBy("crawl_id", "page_num", "card_pos").collect():
        d = r.asDict()
        got.setdefault((d.pop("crawl_id"), d.pop("page_num")), []).append(
            {k: v for k, v in d.items() if k != "card_pos"})
    assert got == expected


def test_crawl_progress_counts(spark, landed):
    df, _, counts = landed
    pages = scan_landed_pages(df)
    kept = P.crawl_bounded(pages, None)
    cards = X.dedup_page_links(X.page_anchors(kept, BASE))
    rows = {(r["crawl_id"], r["page_num"]): (r["events"], r["running_total"])
            for r in P.crawl_progress(kept, cards).collect()}
    for crawl in range(3):
        total = 0
        for p in (1, 2):
            total += counts[(crawl, p)]
            assert rows[(crawl, p)] == (counts[(crawl, p)], total)
        assert (crawl, 3) not in rows
