"""Text cleaning and parsing as native Spark column expressions.

White space follows Unicode: runs of any white space character, including
the no-break space and the separators U+001C..U+001F, count as one space.
Stripping is a character-set trim and collapsing one explicit character
class, both cheaper than Java's Unicode-property regex flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from finishline.schemas import MONTHS, STATE_NAMES, UNKNOWN_STATE_ABBR, UNKNOWN_STATE_NAME

# Every Unicode white space character (tab, newline, the separators
# U+001C..U+001F, no-break space, the U+2000 spaces, ...), taken from
# Python's own definition so cleaned text matches Python's str.split/strip.
WS_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
WS = "[" + "".join(f"\\u{ord(c):04x}" for c in WS_CHARS) + "]"
_WS_RUN = WS + "+"

# "| 1.234 concluintes": a bar, digits and dots, then the lower-case word.
FINISHERS_PATTERN = r"\|\s*([0-9.]+)\s*concluintes"
# "10 k": a digit run at a word boundary, optional space, a word-final k.
KM_PATTERN = r"(?U)\b([0-9]+)\s*k\b"
# "Cidade - UF": shortest prefix, a hyphen, two ASCII capitals.
LOCATION_PATTERN = r"^(.+?) *- *([A-Z]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    """Collapse white space runs to one space and strip both ends (NULL stays NULL)."""
    return F.btrim(F.regexp_replace(_col(c), _WS_RUN, " "), F.lit(" "))


def strip(c) -> Column:
    """Remove Unicode white space at both ends (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def is_blank(c) -> Column:
    """True when NULL or only white space."""
    return _col(c).isNull() | (strip(c) == F.lit(""))


def slug_hash(slug) -> Column:
    """Event identity: MD5 hex of the stripped, lower-cased slug; NULL when blank."""
    return F.when(~is_blank(slug), F.md5(F.lower(strip(slug))))


def parse_int(text, cast: str = "int") -> Column:
    """An optionally signed run of ASCII digits, else NULL (also when out of range)."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(cast))


def dotted_count(run) -> Column:
    """Digits with dots as thousands separators: every dot dropped; NULL when only dots."""
    return F.replace(_col(run), F.lit("."), F.lit("")).try_cast("bigint")


def finishers_in(text) -> Column:
    """The '| N concluintes' count in a normalised text, NULL when absent."""
    return dotted_count(F.regexp_extract(_col(text), FINISHERS_PATTERN, 1))


def km_in(text) -> Column:
    """The kilometre label ('5', '05', ...) of a normalised distance text, NULL when absent."""
    low = F.lower(_col(text))
    return F.when(low.rlike(KM_PATTERN), F.regexp_extract(low, KM_PATTERN, 1))


def month_number(abbr) -> Column:
    """1..12 for a lower-case Portuguese month abbreviation, else NULL."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), _col(abbr))
    return F.when(pos > 0, pos.cast("int"))


def iso_date_text(year, month, day) -> Column:
    """'yyyy-mm-dd' with zero padding, not validated; NULL if a part is NULL."""
    y, m, d = _col(year), _col(month), _col(day)
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(),
                  F.format_string("%04d-%02d-%02d", y, m, d))


def calendar_date(year, month, day) -> Column:
    """The real date for year 1..9999, month and day; NULL when missing or impossible."""
    y, m, d = _col(year), _col(month), _col(day)
    ok = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    return F.when(ok, F.format_string("%04d-%02d-%02d", y, m, d).try_cast("date"))


def iso_weekday(d) -> Column:
    """Monday 1 .. Sunday 7."""
    return (F.weekday(_col(d)) + F.lit(1)).cast("smallint")


def state_abbreviation(state) -> Column:
    """Stripped, upper-cased state code; any length but 2 (NULL included) becomes NI."""
    s = F.upper(strip(state))
    return F.when(F.length(s) == 2, s).otherwise(F.lit(UNKNOWN_STATE_ABBR))


def _state_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in STATE_NAMES.items() for x in kv])


def state_name(abbreviation) -> Column:
    """Name of a listed code; every other code is named 'Não informado'."""
    return F.coalesce(F.try_element_at(_state_map(), _col(abbreviation)), F.lit(UNKNOWN_STATE_NAME))


def is_listed_state(abbreviation) -> Column:
    """True for the 27 listed codes (NI is not listed)."""
    return _col(abbreviation).isin(list(STATE_NAMES))


def all_digits(c) -> Column:
    return _col(c).rlike(r"^[0-9]+\z")


def digits_value_in(c, lo: int, hi: int) -> Column:
    """For an all-digit text: whether its integer value lies in lo..hi (any length)."""
    t = F.regexp_replace(_col(c), "^0+", "")
    width = len(str(hi))
    return (F.length(t) <= width) & F.coalesce(t.try_cast("bigint"), F.lit(0)).between(lo, hi)
