"""Small builders of landed rows for tests.

Every card, page, event and athlete built here is made up for the tests.
"""

import datetime as dt

from finishline import schemas
from finishline.sources.warehouse import Warehouse

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def card(seq, slug, y, m, d, city, state, distances=None, name="Corrida", crawl_id=1, page_num=1):
    kms = [k for k, _ in distances] if distances is not None else None
    fins = [f for _, f in distances] if distances is not None else None
    return (seq, crawl_id, page_num, seq, f"https://races.example/evento/{slug}/", slug, name, y, d, m, None,
            None, city, state, None, kms, fins)


def cards_df(spark, rows):
    return spark.createDataFrame(rows, schemas.EVENT_CARDS)


def warehouse(spark, state=(), city=(), date=(), event=(), modality=(), category=(), result=()):
    w = schemas.WAREHOUSE
    return Warehouse(
        state=spark.createDataFrame(list(state), w["state"]),
        city=spark.createDataFrame(list(city), w["city"]),
        date=spark.createDataFrame(list(date), w["date"]),
        event=spark.createDataFrame(list(event), w["event"]),
        modality=spark.createDataFrame(list(modality), w["modality"]),
        category=spark.createDataFrame(list(category), w["category"]),
        result=spark.createDataFrame(list(result), w["result"]),
    )


def page(crawl_id, page_num, status=200, html="", fetched_at=None):
    return (crawl_id, page_num, f"https://corridas.example/api/eventos.cfm?page={page_num}", status,
            fetched_at or T0 + dt.timedelta(seconds=page_num), html)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LISTING_PAGES)


def card_html(slug, y="2024", d="10", m="mar", title="Corrida", info="Santos - SP&nbsp;| 10 concluintes",
              kms=("5K | 10 concluintes",)):
    k = "".join(f'<div class="kms">{x}</div>' for x in kms)
    return (f'<a href="/evento/{slug}/" class="card"><div class="card-header"><span>{y}</span></div>'
            f'<div class="card-body"><span class="fw-bold fs-5">{d}</span> <span class="fw-bold fs-6">{m}</span>'
            f'<h2 class="h5">{title}</h2><p class="h6 mb-1 small">{info}</p>{k}</div></a>')
