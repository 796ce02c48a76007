"""Counts that describe a text's form: words, symbols, repeated lines and repeated phrases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from finishline.llm.texts import IS_SPACE, Hasher, Words, mix, shingle_hashes, text_bytes, text_slices

SYMBOLS = b"#*$%&|<>"

#: word_chars: code points in words. n_dup_lines: lines with a word that equal an earlier line of the text.
#: n_repeat_words: words in 3-word windows that the text has twice or more. n_same_words: words equal to the one before.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_same_words", "n_distinct_words", "n_upper", "n_letters", "n_digits", "n_marks")


def _is(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _DIGIT = _is(SYMBOLS), _is(b"0123456789")
_UPPER = _is(bytes(range(65, 91)))
_LETTER = _UPPER | _is(bytes(range(97, 123))) | _is(bytes(range(0xC2, 0xF5)))  # the latter begin a non-ASCII character
_MARK = _is(bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127)))
_WORD_CHARACTER = ~_is(bytes(range(0x80, 0xC0))) & ~IS_SPACE


def _found_before(keys: np.ndarray) -> np.ndarray:
    """Of each key: whether an earlier one is equal."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """Each of ``COUNTS`` for every text; 0 for a null or empty one."""
    data, offsets = text_bytes(texts)
    words, hasher = Words(data, offsets), Hasher(data)
    hashes, row = hasher(words.starts, words.ends), np.arange(len(texts), dtype=np.uint64)

    def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    n_words = np.diff(words.bounds)
    own = mix(row + np.uint64(1))  # keeps equal words of different texts apart
    of_word = np.repeat(own, n_words)
    windows = shingle_hashes(hashes, 3) + of_word[:max(0, len(hashes) - 2)]
    inside = of_word[2:] == of_word[:-2]
    keys = mix(windows[inside])
    again = _found_before(keys) | _found_before(keys[::-1])[::-1]
    at, covered = np.flatnonzero(inside)[again], np.zeros(len(hashes), bool)
    for i in range(3):
        covered[at + i] = True
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(breaks + 1, offsets[:-1])
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)],
                      offsets[np.searchsorted(offsets, starts, "right")])
    first, after = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    full = first < after
    starts, ends, first = starts[full], ends[full], first[full]
    line_row = np.searchsorted(words.bounds, first, "right") - 1
    twice = _found_before(mix(hasher(starts, ends) + own[line_row]))
    by_row = lambda flags: np.bincount(line_row, flags, len(texts)).astype(np.int64)

    return {
        "n_words": n_words, "word_chars": total(_WORD_CHARACTER[data], offsets),
        "n_symbols": total(_SYMBOL[data], offsets), "n_dup_lines": by_row(twice),
        "n_repeat_words": total(covered, words.bounds), "n_lines": by_row(np.ones(len(line_row))),
        "n_same_words": total(same, words.bounds), "n_distinct_words": total(~_found_before(mix(hashes + of_word)), words.bounds),
        "n_upper": total(_UPPER[data], offsets), "n_letters": total(_LETTER[data], offsets),
        "n_digits": total(_DIGIT[data], offsets), "n_marks": total(_MARK[data], offsets)}


def counts_of(columns: int):
    """For ``mapInArrow``: the first ``columns`` columns as they are, then ``COUNTS`` of the text in the one after them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, columns):
                found = count(part.column(columns))
                yield pa.record_batch([*part.columns[:columns], *(pa.array(found[c], pa.int64()) for c in COUNTS)],
                                      [*part.schema.names[:columns], *COUNTS])
    return run


COUNTS_SCHEMA = ", ".join(f"{c} bigint" for c in COUNTS)
