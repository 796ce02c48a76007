"""Event-card extraction from listing pages, and card-level profiles.

``page_anchors`` is the only Python step: whole pages travel to Python
workers in Arrow batches (``mapInArrow``) and come back as one row per event
anchor with raw field texts. Everything after it is a native column
expression on those rows, so it stays inside whole-stage code generation
and needs no shuffle: a page's anchors are produced together, which is why
the first-link-per-URL test of a page is decided during the parse rather
than by a window over all anchors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from finishline.functions import html as page_html
from finishline.functions import text as tx
from finishline.schemas import CARD_KEY, DEFAULT_BASE_URL, EVENT_LINK_PREFIX, STATE_NAMES, UNKNOWN_STATE_ABBR

# The page parser travels to Python workers inside the task closure, so the
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(page_html)

ANCHOR_SCHEMA = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("first_link", T.BooleanType()),
    T.StructField("name_text", T.StringType()),
    T.StructField("year_text", T.StringType()),
    T.StructField("day_text", T.StringType()),
    T.StructField("month_text", T.StringType()),
    T.StructField("info_text", T.StringType()),
    T.StructField("kms_texts", T.ArrayType(T.StringType())),
])

RAW_COLUMNS = ["crawl_id", "page_num", "card_pos", "href", "url", "name_text", "year_text",
               "day_text", "month_text", "info_text", "kms_texts"]


def _anchor_batches(base_url: str, link_prefix: str):
    parse_cards, few_pages = page_html.parse_cards, page_html.few_pages

    def run(batches):
        import pyarrow as pa

        schema = pa.schema([
            ("crawl_id", pa.int64()), ("page_num", pa.int32()), ("card_pos", pa.int32()),
            ("href", pa.string()), ("url", pa.string()), ("first_link", pa.bool_()),
            ("name_text", pa.string()), ("year_text", pa.string()), ("day_text", pa.string()),
            ("month_text", pa.string()), ("info_text", pa.string()),
            ("kms_texts", pa.list_(pa.string())),
        ])
        names = schema.names
        for batch in few_pages(batches):
            cols = {n: [] for n in names}
            crawl = batch.column("crawl_id").to_pylist()
            page = batch.column("page_num").to_pylist()
            html = batch.column("html").to_pylist()
            for c, p, h in zip(crawl, page, html):
                for card in parse_cards(h, base_url, link_prefix):
                    cols["crawl_id"].append(c)
                    cols["page_num"].append(p)
                    for n in names[2:]:
                        cols[n].append(card[n])
            yield pa.RecordBatch.from_arrays([pa.array(cols[n], type=schema.field(n).type) for n in names],
                                             schema=schema)
    return run


def page_anchors(pages: DataFrame, base_url: str = DEFAULT_BASE_URL,
                 link_prefix: str = EVENT_LINK_PREFIX) -> DataFrame:
    """One row per event anchor of every page, with ``first_link`` marking the first per URL."""
    return (pages.select("crawl_id", "page_num", "html")
            .mapInArrow(_anchor_batches(base_url, link_prefix), ANCHOR_SCHEMA))


def with_anchors(pages: DataFrame, base_url: str = DEFAULT_BASE_URL,
                 link_prefix: str = EVENT_LINK_PREFIX) -> DataFrame:
    """Every row of ``pages``, repeated pages too, with its event anchors as the array ``anchors``."""
    parse_cards, few_pages, column = page_html.parse_cards, page_html.few_pages, pages.columns.index("html")
    fields = [f.name for f in ANCHOR_SCHEMA.fields[2:]]
    schema = T.StructType(pages.schema.fields + [T.StructField("anchors", T.ArrayType(T.StructType(ANCHOR_SCHEMA.fields[2:])))])

    def run(batches):
        import pyarrow as pa

        text = dict.fromkeys(fields, pa.string()) | {"card_pos": pa.int32(), "first_link": pa.bool_(), "kms_texts": pa.list_(pa.string())}
        kind = pa.list_(pa.struct(list(text.items())))
        for batch in few_pages(batches):
            found = [[{f: card[f] for f in fields} for card in parse_cards(html.as_py(), base_url, link_prefix)] for html in batch.column(column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "anchors"])

    return pages.mapInArrow(run, schema)


def explode_cards(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every event anchor with its position, absolute URL and raw field texts."""
    return page_anchors(pages, base_url).select(*RAW_COLUMNS)


def dedup_page_links(anchors: DataFrame) -> DataFrame:
    """Keep the first anchor for each absolute URL within a page (exact comparison)."""
    return anchors.filter(F.col("first_link"))


def card_slug(href) -> F.Column:
    """Last path segment of the link: leading and trailing '/' removed, then after the last '/'."""
    return F.substring_index(F.btrim(F.col(href), F.lit("/")), "/", -1)


def card_name(name_text) -> F.Column:
    return tx.norm(name_text)


def card_date_columns(clean=tx.norm) -> dict:
    """year, day, month_abbr, month and the unvalidated date string from raw texts.

    ``clean`` reads a text; ``F.col`` does for texts that are normalised already.
    """
    year = tx.parse_int(clean("year_text"))
    day = tx.parse_int(clean("day_text"))
    abbr = F.lower(clean("month_text"))
    month = tx.month_number(abbr)
    return {"year": year, "day": day, "month": month, "month_abbr": abbr,
            "date": tx.iso_date_text(year, month, day)}


def _info_line() -> F.Column:
    return F.replace(tx.norm("info_text"), F.lit("&nbsp"), F.lit(" "))


def card_location_columns(line=None) -> dict:
    """City and state of the info line; ``line`` is that line if it is cleaned already."""
    t = _info_line() if line is None else F.col(line)
    found = t.rlike(tx.LOCATION_PATTERN)
    city = tx.norm(F.regexp_extract(t, tx.LOCATION_PATTERN, 1))
    state = F.regexp_extract(t, tx.LOCATION_PATTERN, 2)
    return {"city": F.when(found, city), "state": F.when(found, state)}


def card_total_finishers(line=None) -> F.Column:
    return tx.finishers_in(_info_line() if line is None else F.col(line))


def card_distance_items() -> F.Column:
    """The distance items that have a km, as structs of km label and finishers. Each text is normalised once."""
    return F.filter(
        F.transform(F.transform(F.col("kms_texts"), tx.norm), lambda t: F.struct(
            tx.km_in(t).alias("km"),
            tx.finishers_in(t).alias("finishers"))),
        lambda x: x["km"].isNotNull())


def card_distance_columns(items=None) -> dict:
    """Ordered km labels and their finishers; both NULL when no item has a km. ``items`` holds the items if they are read already."""
    items = card_distance_items() if items is None else F.col(items)
    keep = F.size(items) > 0
    return {"distances": F.when(keep, F.transform(items, lambda x: x["km"])),
            "finishers": F.when(keep, F.transform(items, lambda x: x["finishers"]))}


def extract_events(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Event card records of every page: one per distinct link per page, positioned."""
    return events_of_anchors(page_anchors(pages, base_url))


def events_of_anchors(anchors: DataFrame) -> DataFrame:
    """Event card records of the event anchors of pages."""
    # Fields are read from texts that are cleaned in a step before: several need the same text.
    cards = dedup_page_links(anchors).select(
        "crawl_id", "page_num", "card_pos", "url", "href", card_name("name_text").alias("name"),
        *[tx.norm(c).alias(c) for c in ("year_text", "day_text", "month_text")],
        _info_line().alias("info_line"), card_distance_items().alias("items"))
    dates = card_date_columns(F.col)
    loc = card_location_columns("info_line")
    dist = card_distance_columns("items")
    return cards.select(
        "crawl_id", "page_num", "card_pos", "url",
        card_slug("href").alias("slug"), "name",
        dates["year"].alias("year"), dates["day"].alias("day"), dates["month"].alias("month"),
        dates["month_abbr"].alias("month_abbr"), dates["date"].alias("date"),
        loc["city"].alias("city"), loc["state"].alias("state"),
        card_total_finishers("info_line").alias("total_finishers"),
        dist["distances"].alias("distances"), dist["finishers"].alias("finishers"))


def distinct_cards(cards: DataFrame) -> DataFrame:
    """Landed cards may repeat as exact copies under one ``seq``: keep one row per seq.

    Cards extracted here carry no ``seq``; their positions are unique by
    construction, so they pass through without a shuffle.
    """
    if "seq" in cards.columns:
        return cards.dropDuplicates(["seq"])
    return cards


def card_field_profile(cards: DataFrame) -> DataFrame:
    """Per crawl, how many cards lack or garble each field the loader needs."""
    c = distinct_cards(cards)
    abbr = F.upper(tx.strip("state"))
    known = abbr.isin(list(STATE_NAMES) + [UNKNOWN_STATE_ABBR])

    def n(cond):
        return F.count_if(cond).cast("bigint")

    return c.groupBy("crawl_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("cards"),
        n(tx.is_blank("slug")).alias("blank_slugs"),
        n(F.col("name").isNull()).alias("missing_names"),
        n(F.col("date").isNull()).alias("missing_dates"),
        n(F.col("city").isNull() | F.col("state").isNull()).alias("missing_locations"),
        n(F.col("state").isNotNull() & ~known).alias("unknown_states"),
        n(F.col("total_finishers").isNull()).alias("missing_totals"),
        n(F.col("distances").isNull() | (F.size("distances") == 0)).alias("no_distances"))


def reconcile_card_finishers(cards: DataFrame) -> DataFrame:
    """Each card's total finishers against the sum over its distance items."""
    c = distinct_cards(cards)
    fins = F.filter(F.coalesce(F.col("finishers"), F.array().cast("array<bigint>")), lambda x: x.isNotNull())
    total = F.aggregate(fins, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return (c.filter(F.col("total_finishers").isNotNull() & (F.size(fins) > 0))
            .select(*CARD_KEY, "total_finishers", total.alias("distance_sum"))
            .withColumn("difference", F.col("total_finishers") - F.col("distance_sum")))
