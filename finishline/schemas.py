"""Schemas, lookups and declared constraints of the race warehouse.

The values here must match the published listing site and the declared
warehouse schema exactly, so they are stated plainly in natural order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Portuguese month abbreviations, January to December, as the listing prints them.
MONTHS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

# The 27 Brazilian federative units: abbreviation and name.
STATE_NAMES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AP": "Amapá",
    "AM": "Amazonas",
    "BA": "Bahia",
    "CE": "Ceará",
    "DF": "Distrito Federal",
    "ES": "Espírito Santo",
    "GO": "Goiás",
    "MA": "Maranhão",
    "MT": "Mato Grosso",
    "MS": "Mato Grosso do Sul",
    "MG": "Minas Gerais",
    "PA": "Pará",
    "PB": "Paraíba",
    "PR": "Paraná",
    "PE": "Pernambuco",
    "PI": "Piauí",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RS": "Rio Grande do Sul",
    "RO": "Rondônia",
    "RR": "Roraima",
    "SC": "Santa Catarina",
    "SP": "São Paulo",
    "SE": "Sergipe",
    "TO": "Tocantins",
}

# Placeholders for a missing or unusable state code and a missing city.
UNKNOWN_STATE_ABBR = "NI"
UNKNOWN_STATE_NAME = "Não informado"
UNKNOWN_CITY_NAME = "Não informado"

# Listing-site defaults: the site root that relative links resolve against,
# and the text that marks a page holding event links.
DEFAULT_BASE_URL = "https://corridas.example"
EVENT_LINK_PREFIX = "/evento/"
EVENT_LINK_MARKER = 'href="/evento/'

# Card position: crawl, page and position on the page. Every order-dependent
# rule ("first card wins") sorts by these columns.
CARD_KEY = ["crawl_id", "page_num", "card_pos"]
PAGE_KEY = ["crawl_id", "page_num"]

LISTING_PAGES = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

EVENT_CARDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_abbr", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("total_finishers", T.LongType()),
    T.StructField("distances", T.ArrayType(T.StringType())),
    T.StructField("finishers", T.ArrayType(T.LongType())),
])

RACE_RESULTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("overall_pos", T.IntegerType()),
    T.StructField("bib_number", T.StringType()),
    T.StructField("athlete_name", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("pace", T.StringType()),
    T.StructField("finish_time", T.StringType()),
    T.StructField("gap", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Stored warehouse tables. Intervals are kept as microseconds (BIGINT).
WAREHOUSE = {
    "state": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("abbreviation", T.StringType()),
    ]),
    "city": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("state_id", T.LongType()),
    ]),
    "date": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("day", T.ShortType()),
        T.StructField("month", T.ShortType()),
        T.StructField("year", T.ShortType()),
        T.StructField("day_of_week", T.ShortType()),
        T.StructField("is_holiday", T.BooleanType()),
    ]),
    "event": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("slug", T.StringType()),
        T.StructField("hash_slug", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "modality": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("distance", T.ShortType()),
        T.StructField("finishers", T.IntegerType()),
    ]),
    "category": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "result": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("modality_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("overall_pos", T.IntegerType()),
        T.StructField("bib_number", T.StringType()),
        T.StructField("athlete_name", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("pace_us", T.LongType()),
        T.StructField("finish_time_us", T.LongType()),
        T.StructField("gap_us", T.LongType()),
    ]),
}

WAREHOUSE_TABLES = ["state", "city", "date", "event", "modality", "category", "result"]

# Declared column rules of the warehouse schema.
# Nullable columns: every other column is NOT NULL.
NULLABLE = {
    "modality": {"finishers"},
    "result": {"bib_number", "team", "pace_us", "gap_us"},
}

# Maximum characters of the VARCHAR/CHAR columns.
MAX_LENGTH = {
    "state": {"name": 100, "abbreviation": 2},
    "city": {"name": 150},
    "event": {"slug": 255, "hash_slug": 32, "name": 255},
    "category": {"name": 20},
    "result": {"bib_number": 20, "athlete_name": 255, "team": 255},
}

SMALLINT_RANGE = (-32768, 32767)
INT_RANGE = (-2147483648, 2147483647)

# Integer columns narrower than BIGINT, with the range their SQL type allows.
INTEGER_RANGE = {
    "date": {"day": SMALLINT_RANGE, "month": SMALLINT_RANGE, "year": SMALLINT_RANGE,
             "day_of_week": SMALLINT_RANGE},
    "modality": {"distance": SMALLINT_RANGE, "finishers": INT_RANGE},
    "result": {"overall_pos": INT_RANGE},
}

# CHECK constraints: inclusive bounds (None = open).
CHECKS = {
    "date": {"day": (1, 31), "month": (1, 12), "day_of_week": (1, 7)},
    "modality": {"distance": (1, None), "finishers": (0, None)},
    "result": {"overall_pos": (1, None)},
}

# Primary and unique keys: constraint name -> (table, key columns).
UNIQUE_KEYS = {
    "state_pkey": ("state", ["id"]),
    "city_pkey": ("city", ["id"]),
    "date_pkey": ("date", ["id"]),
    "event_pkey": ("event", ["id"]),
    "modality_pkey": ("modality", ["id"]),
    "category_pkey": ("category", ["id"]),
    "result_pkey": ("result", ["id"]),
    "uq_state_name": ("state", ["name"]),
    "uq_state_abbreviation": ("state", ["abbreviation"]),
    "uq_city_state": ("city", ["name", "state_id"]),
    "uq_date": ("date", ["date"]),
    "uq_event_hash": ("event", ["hash_slug"]),
    "uq_modality_event": ("modality", ["event_id", "distance"]),
    "uq_category_name": ("category", ["name"]),
    "uq_result": ("result", ["modality_id", "category_id", "bib_number"]),
}

# Foreign keys: constraint name -> (child table, column, parent table).
FOREIGN_KEYS = {
    "fk_city_state": ("city", "state_id", "state"),
    "fk_event_city": ("event", "city_id", "city"),
    "fk_event_date": ("event", "date_id", "date"),
    "fk_modality_event": ("modality", "event_id", "event"),
    "fk_result_event": ("result", "event_id", "event"),
    "fk_result_modality": ("result", "modality_id", "modality"),
    "fk_result_category": ("result", "category_id", "category"),
}
