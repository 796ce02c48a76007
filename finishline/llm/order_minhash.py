"""Order MinHash: fingerprints that tell how similar two texts are in wording and in order.

A text's elements are its pairs of neighbouring words, each with its number
among equal pairs, so that repetitions count. Each character of a word of
more than ``WORD`` characters counts as a word, so texts that are written
without spaces have elements too. A hash spreads the elements
over ``BINS`` bins. Of each bin the two elements with the least hashes are
taken, put back in the order in which the text has them, and hashed as a
tuple. Two fingerprints agree on a bin if both elements survive in the same
order, so moved passages count as changes, as they do in edit distance.

Everything is built-in column functions; a text never leaves its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.frames import fresh_names

BINS = 64
#: Characters of the longest word that is taken as a whole.
WORD = 24
#: Low bits of a number that hold the place in the text; the others hold a hash.
PLACE = 24
_BIN = 64 - (BINS - 1).bit_length()


def _packed(value: Column, place: Column) -> Column:
    """A hash above a place, so that one sort of plain numbers orders by hash, then by place."""
    return F.shiftleft(F.shiftright(value, PLACE), PLACE).bitwiseOR(F.pmod(place, F.lit(1 << PLACE)).cast("bigint"))


def _run_starts(values: Column, shift: int) -> Column:
    """Where the numbers' upper bits differ from those before."""
    upper = lambda i: F.shiftright(F.get(values, i), shift)
    places = F.when(F.size(values) > 0, F.sequence(F.lit(0), F.size(values) - 1)).otherwise(F.expr("cast(array() as array<int>)"))
    return F.filter(places, lambda i: (i == 0) | (upper(i) != upper(i - 1)))


def add_fingerprint(texts: DataFrame, text_column: str = "text", out: str = "fingerprint") -> DataFrame:
    """The table with ``out``: an array of up to ``BINS`` numbers. Equal texts have equal ones; a null or blank text an empty one."""
    words, pairs, runs, elements, heads = fresh_names(texts, "words", "pairs", "runs", "elements", "heads")
    kept = [F.col(f"`{c}`") for c in texts.columns]
    col = F.col
    df = texts.select(*kept, F.split(F.trim(F.regexp_replace(F.coalesce(text_column, F.lit("")), r"[\x09-\x0D]", " ")), " +").alias(words))
    long = lambda w: F.char_length(w) > WORD
    single = F.flatten(F.transform(col(words), lambda w: F.when(long(w), F.split(w, "")).otherwise(F.array(w))))
    df = df.select(*kept, F.when(F.exists(words, long), single).otherwise(col(words)).alias(words))
    df = df.select(*kept, F.sort_array(F.transform(F.when(F.get(words, F.lit(0)) != "", col(words)).otherwise(F.expr("cast(array() as array<string>)")),
                   lambda w, i: _packed(F.xxhash64(w, F.get(col(words), i + 1)), i))).alias(pairs))
    df = df.select(*kept, pairs, _run_starts(col(pairs), PLACE).alias(runs))
    numbered = F.flatten(F.transform(col(runs), lambda start, j: F.transform(
        F.slice(col(pairs), start + 1, F.coalesce(F.get(col(runs), j + 1), F.size(pairs)) - start),
        lambda p, n: _packed(F.xxhash64(F.shiftright(p, PLACE), n), p.bitwiseAND(F.lit((1 << PLACE) - 1))))))
    df = df.select(*kept, F.sort_array(numbered).alias(elements))
    df = df.select(*kept, elements, _run_starts(col(elements), _BIN).alias(heads))

    def signature(i):
        a, b = F.get(col(elements), i), F.get(col(elements), i + 1)
        value, place = lambda x: F.shiftright(x, PLACE), lambda x: x.bitwiseAND(F.lit((1 << PLACE) - 1))
        paired = F.shiftright(a, _BIN) == F.shiftright(b, _BIN)
        return F.when(paired & (place(b) < place(a)), F.hash(value(b), value(a))).when(paired, F.hash(value(a), value(b))).otherwise(F.hash(value(a)))

    return df.select(*kept, F.transform(col(heads), signature).alias(out))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of bins on which two fingerprints agree, 0 to 1; 1 for two empty ones."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(
        F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b))))


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as hexadecimal digits, 8 a bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")
