"""Finding secrets in texts: known forms, and random strings by how badly they compress into tokens.

A token vocabulary has long tokens for what people write and only short ones
for random characters. A string with few characters per token is therefore
taken for a key or password, unless it is a digest of a known length or an
identifier such as a UUID or a plain number. Ordinary words joined to a key,
as in a path, must not hide it, so the sections of a string are judged too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.llm.texts import text_slices
from finishline.llm.tokens import SPLIT, parse_ranks, vocabulary_file

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Hex digests (MD5, SHA-1, SHA-2), UUIDs, numbers with separators, and strings of one case without a digit.
KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                   r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+|[a-z+/_=-]+|[A-Z+/_=-]+)")
#: What a candidate is made of: UUIDs, letters with digits, and separators.
PART = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])|[A-Za-z0-9]+|[+/_=-]+")
SHORTEST = 20
VOCABULARY = "byte_bpe_50k.tiktoken"
SPANS = "array<struct<kind:string,start:int,end:int>>"


@lru_cache(2)
def _encoding(content: bytes):
    import tiktoken

    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=parse_ranks(content), special_tokens={})


def random_sections(text: str, encode: Callable[[str], list[int]], characters_per_token: float) -> list[tuple[int, int]]:
    """Where random strings are in ``text``, a candidate: all of it, or else its sections between separators.

    Each part has as many points as it has characters too few for its
    tokens. A section begins where points are gained and ends where their sum
    is highest before it falls to 0; the search goes on behind that end.
    """
    excess = lambda x: characters_per_token * len(encode(x)) - len(x)
    if len(text) < SHORTEST or KNOWN.fullmatch(text):
        return []
    if excess(text) > 0:
        return [(0, len(text))]
    parts = [(m.start(), m.end(), -math.inf if len(m[0]) >= SHORTEST and KNOWN.fullmatch(m[0]) else excess(m[0]), m[0][0].isalnum())
             for m in PART.finditer(text)]
    found, at = [], 0
    while at < len(parts):
        if parts[at][2] <= 0 or not parts[at][3]:
            at += 1
            continue
        first, last, points, most = at, at, 0.0, 0.0
        for i in range(first, len(parts)):
            points += parts[i][2]
            if points <= 0:
                break
            if points > most and parts[i][3]:
                last, most = i, points
        a, b = parts[first][0], parts[last][1]
        if b - a >= SHORTEST and not KNOWN.fullmatch(text[a:b]):
            found.append((a, b))
        at = last + 1
    return found


def find_secrets(text: str | None, vocabulary: bytes, characters_per_token: float) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in code points, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((a, b) for a, _, b in found)
    for m in CANDIDATE.finditer(text):
        at = m.start()
        for a, b in [*((a, b) for a, b in known if a < m.end() and m.start() < b), (m.end(), m.end())]:
            # Between two known forms, without the separators that join it to them.
            start, end = at, max(at, a)
            if start > m.start():
                start = end - len(text[start:end].lstrip("+/_=-"))
            if end < m.end():
                end = start + len(text[start:end].rstrip("+/_-"))
            found += [(start + x, 3, start + y) for x, y in random_sections(text[start:end], _encoding(vocabulary).encode_ordinary, characters_per_token)]
            at = max(at, b)
    return [(KINDS[kind], a, b) for a, kind, b in sorted(found)]


def _scan(vocabulary, characters_per_token: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(x, vocabulary.value, characters_per_token)]
                         for x in part.column(1).to_pylist()]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
                yield pa.record_batch([part.column(0), pa.array(spans, kind)], ["doc_id", "spans"])
    return run


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 vocabulary_folder: str | None = None, characters_per_token: float = 2.0) -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``, an array of ``(kind, start, end)``.

    Kinds: ``assign`` (a keyword and its value of 6 or more characters),
    ``access`` (access key ids), ``hex`` (24 or more hex digits) and
    ``random`` (20 or more characters with fewer than
    ``characters_per_token`` characters a token, outside the other kinds;
    also as a section of a longer string).
    Offsets are code points, the end exclusive. A null text has no spans.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary_file(VOCABULARY, vocabulary_folder))
    return rows.mapInArrow(_scan(vocabulary, characters_per_token), f"doc_id {dict(rows.dtypes)['doc_id']}, spans {SPANS}")


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str:
    """The text with ``mark`` in place of each span, or of each run of overlapping spans."""
    out, at = [], 0
    for _, a, b in spans:
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join(out) + text[at:]


def redact_secrets(documents: DataFrame, text_column: str = "text", length_column: str | None = None,
                   vocabulary_folder: str | None = None, characters_per_token: float = 2.0) -> DataFrame:
    """The same table with every secret in its texts replaced by ``[SECRET]``; null texts stay null.

    ``length_column``, if given, is set to the characters of each changed text.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary_file(VOCABULARY, vocabulary_folder))
    column = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column):
                given = part.column(column).to_pylist()
                texts = [x and redact(x, find_secrets(x, vocabulary.value, characters_per_token)) for x in given]
                part = part.set_column(column, part.schema.field(column), pa.array(texts, part.schema.field(column).type))
                if length_column:
                    at = part.schema.get_field_index(length_column)
                    sizes = [n if x == y else len(y) for n, x, y in zip(part.column(at).to_pylist(), given, texts)]
                    part = part.set_column(at, part.schema.field(at), pa.array(sizes, part.schema.field(at).type))
                yield part

    return documents.mapInArrow(run, documents.schema)
