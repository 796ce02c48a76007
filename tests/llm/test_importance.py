"""Importance resampling against a plain version with zlib's checksums. All texts are made up."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from finishline.llm.importance import resample, span_crcs

DOCUMENTS = [(3, "The cat sat on the mat, the mat. " * 4), (1, "The cat sat on the mat, the mat. " * 4), (2, "Über ÉTÉ 42 naïve naïve " * 5),
             (4, None), (5, ""), (6, "short text"), (7, "x" * 500 + " word" * 30), (8, "other words entirely here now " * 5),
             (8, "other words entirely here now " * 5), (9, "the cat and the mat " * 8), (None, "nothing known of the cat here " * 5)]
TARGET = [("the cat sat",), (None,), ("a mat a CAT",)]


def plainly(documents, target, percent, most_words, buckets):
    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(found[i:i + n]) for n in range(1, most_words + 1) for i in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(run.encode()) % buckets for run in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in documents], [x[0] for x in target]))
    all_s, all_t = s.total() + buckets, t.total() + buckets
    rows = []
    for doc_id, text in documents:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] or 0))
    drawn = able[:percent * len(able) // 100]
    return Counter((*r, next((i + 1 for i, d in enumerate(drawn) if d is r), None)) for r in rows)


def test_equals_plain_version(spark):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string").repartition(5)
    target = spark.createDataFrame(TARGET, "text string")
    for percent, most_words, buckets in ((50, 1, 10_000), (100, 3, 50)):
        found = resample(documents, target, percent, most_words=most_words, buckets=buckets).collect()
        assert Counter(map(tuple, found)) == plainly(DOCUMENTS, TARGET, percent, most_words, buckets)


def test_empty_tables_and_clashing_columns(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    target = spark.createDataFrame(TARGET, "text string")
    assert resample(none, target).collect() == []
    odd = spark.createDataFrame([(1, "word " * 20, 5, "a")], "doc_id long, text string, rank int, weight string")
    assert [r["rank"] for r in resample(odd, none, percent=100).collect()] == [1]


def test_checksums_of_spans_longer_than_the_table():
    data = np.random.default_rng(1).integers(0, 256, 3000, dtype=np.uint8)
    spans = [(0, 1), (5, 69), (5, 70), (0, 128), (100, 229), (0, 3000), (2999, 3000)]
    found = span_crcs(data, *np.array(spans).T)
    assert found.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]
