"""The per-page anchor parser, on a representative card and on messy HTML."""

# The HTML snippets below, malformed ones included, are made up for the tests.

import random

import pyarrow as pa

from finishline.functions import html
from finishline.functions.html import parse_cards
from finishline.operators.cards import _anchor_batches

BASE = "https://races.example"

CARD = """<a href="/evento/corrida-a/">
  <div class="card-header"><span>2024</span></div>
  <div class="card-body">
    <span class="fw-bold fs-5">10</span> <span class="fw-bold fs-6">MAR</span>
    <h2 class="h5">Corrida<br>da   Ponte</h2>
    <p class="h6 mb-1 small">São Paulo - SP&nbsp;| 1.234 concluintes</p>
    <div class="kms">5K | 1.000 concluintes</div>
    <div class="kms">10 k</div>
    <div class="kms">Kids</div>
  </div>
</a>"""


def test_representative_card():
    [c] = parse_cards(CARD, BASE)
    assert c["url"] == "https://races.example/evento/corrida-a/"
    assert c["href"] == "/evento/corrida-a/"
    assert c["name_text"] == "Corrida da   Ponte"
    assert (c["year_text"], c["day_text"], c["month_text"]) == ("2024", "10", "MAR")
    assert c["info_text"] == "São Paulo - SP | 1.234 concluintes"
    assert c["kms_texts"] == ["5K | 1.000 concluintes", "10 k", "Kids"]


def test_links_that_count_and_that_do_not():
    page = ('<a href="/evento/a">A</a><!-- <a href="/evento/c">C</a> -->'
            "<a href='/evento/b'>B</a><a href=\"https://h/evento/x\">X</a><a href=\"/eventos/y\">Y</a>")
    assert [c["href"] for c in parse_cards(page, BASE)] == ["/evento/a", "/evento/b"]


def test_first_link_per_url_and_exact_comparison():
    page = ('<a href="/evento/a/"><img src="x.png"></a><a href="/evento/a/"><h2 class="h5">A</h2></a>'
            '<a href="/evento/a"></a><a href="/evento/A/"></a>')
    cards = parse_cards(page, BASE)
    assert [c["first_link"] for c in cards] == [True, False, True, True]
    assert cards[0]["name_text"] is None
    assert [c["card_pos"] for c in cards] == [1, 2, 3, 4]


def test_missing_versus_empty_fields():
    [c] = parse_cards('<a href="/evento/a"><h2 class="h6"></h2><p class="small mb-1 h6"></p></a>', BASE)
    assert c["name_text"] == ""
    assert c["info_text"] == ""
    assert c["year_text"] is None and c["day_text"] is None and c["kms_texts"] == []


def test_ancestor_may_enclose_the_anchor_or_be_it():
    page = ('<div class="card-body"><a href="/evento/a"><span class="fs-5 fw-bold extra">7</span></a></div>'
            '<a class="card-header" href="/evento/b"><span>2025</span></a>'
            '<a href="/evento/c"><span class="fw-bold fs-5">9</span></a>')
    a, b, c = parse_cards(page, BASE)
    assert a["day_text"] == "7"
    assert b["year_text"] == "2025"
    assert c["day_text"] is None


def test_hidden_text_entities_and_first_match():
    page = ('<a href="/evento/a"><h2 class="h5">Run<script>var x="no";</script><style>.a{}</style>'
            '&amp; Walk<!-- hidden --> Fest</h2><h2 class="h5">Second</h2>'
            '<div class="card-header"><span>20<b>24</b></span><span>1999</span></div></a>')
    [c] = parse_cards(page, BASE)
    assert c["name_text"] == "Run & Walk  Fest"
    assert c["year_text"] == "2024"


def test_unclosed_and_stray_tags():
    page = ('</p><a href="/evento/a"><div class="kms">5K<div class="kms">10K</div></div>'
            '<p class="h6 mb-1 small">Natal - RN<br/>| 12 concluintes</a><a href="/evento/b">B</a>')
    a, b = parse_cards(page, BASE)
    assert a["kms_texts"] == ["5K 10K", "10K"]
    assert a["info_text"] == "Natal - RN | 12 concluintes"
    assert b["href"] == "/evento/b"


def test_url_resolution_and_null_page():
    [c] = parse_cards('<a href="/evento/x/../y?q=1#f">y</a>', BASE)
    assert c["url"] == "https://races.example/evento/y?q=1#f"
    assert parse_cards(None, BASE) == []


def test_plain_markup_is_read_like_any_other(monkeypatch):
    """Random pages, with and without markup that only the lenient parser reads."""
    rng = random.Random(7)
    plain = ['<a href="/evento/a">', "<A class='card-header x' HREF='/evento/b?x=1&amp;y=2'>", '<a href="/eventos/">', "</a>", "</a >", '<div class="card-body">',
             '<div class="kms">', '<DIV\nclass="kms" hidden>', "</div>", "</DIV>", '<div class="kms"/>', '<span class="fw-bold fs-5">', '<span class="fs-6 fw-bold" />',
             "<span>", "</span>", '<h2 class="h5" class="h9">', '<h2 class="h5" id="a>b<c">', "</h2>", '<p class="h6 mb-1 small">', "</p>", "<br>", "<br/>", "</br>",
             '<img alt="">', "5K | 1.000", " &nbsp;|&amp;&lt;a&gt; &eacute", "a &", "ção > 3 \n", "<!-- - <a> -->", "<!DOCTYPE html>", "<script>var a=[1];</script>",
             "<title>a &amp; b</title>", "<template>", "</template>", "<style>.a > b{}</style>"]
    odd = ["a < b", "<", "</", "<!-- a -- b -->", "<!-->", "<!", "<?php x ?>", "<a href=/evento/c>", '<a href="/evento/d"class="kms">', '<div class="kms', "<script>if(a<b)</script>",
           "<script>", "<title>", "<iframe><a>", "<![CDATA[x]]>", '<a href="/evento/e?x=1&copy=2">', "<div / class='kms'>", "<x:y>", "</ a>", "<textarea/>", "<!-- open"]
    pages = ["".join(rng.choice(plain if i % 2 or rng.random() < 0.9 else odd) for _ in range(rng.randrange(60))) for i in range(6000)]
    read = html._cards_of_plain
    assert all(read(page, "/evento/") is not None for page in pages[1::2])
    assert any(read(page, "/evento/") is None for page in pages[::2])
    found = [parse_cards(page, BASE) for page in pages]
    monkeypatch.setattr(html, "_cards_of_plain", lambda *_: None)
    for page, cards in zip(pages, found):
        assert cards == parse_cards(page, BASE), page


def test_anchors_are_handed_on_before_all_pages_are_parsed():
    page = '<a href="/evento/made-up"><h2 class="h5">Made up</h2></a>'
    n = 10 * html.PARSED_AT_ONCE + 1
    batch = pa.record_batch({"crawl_id": [1] * n, "page_num": list(range(n)), "html": [page] * n})
    sizes = [found.num_rows for found in _anchor_batches(BASE, "/evento/")(iter([batch]))]
    assert sum(sizes) == n and max(sizes) == html.PARSED_AT_ONCE
