import random
from collections import Counter

import pytest

from finishline.llm.substring_dedup import remove_repeated_strings


def brute_force(texts, length):
    texts = [(t or "").encode() for t in texts]
    found = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if found[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, bytes(c for c, g in zip(t, gone) if not g)))
    return out


def corpus(seed, n=60):
    """Made-up texts that share passages, with edits, periodic stretches and copies."""
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(300)] + ["a", "b"]
    make = lambda k: " ".join(rng.choices(words, k=k))
    passages = [make(k) for k in (8, 10, 12, 20, 60, 200)]
    texts = [None, "", "short", "ab" * 300, "ab" * 40 + make(30), "x" * 39, "x" * 40, "x" * 41, "é" * 90]
    for _ in range(n):
        parts = [make(rng.choice([0, 1, 5, 40]))]
        for _ in range(rng.choice([0, 1, 2])):
            p = list(rng.choice(passages))
            for _ in range(rng.choice([0, 0, 1, 4])):
                p[rng.randrange(len(p))] = "#"
            parts += ["".join(p), make(rng.choice([0, 3]))]
        texts.append(" ".join(parts))
    return texts + texts[20:24]


@pytest.mark.parametrize("length, together", [(40, 20_000), (100, 20_000), (40, 5)])
def test_equals_looking_up_every_string(spark, monkeypatch, length, together):
    monkeypatch.setattr("finishline.llm.substring_dedup.MOST_TOGETHER", together)
    monkeypatch.setattr("finishline.llm.substring_dedup.TOGETHER_BYTES", 2000)
    texts = corpus(length)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 text_key", "2 kept").repartition(3)
    found = sorted((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept))
                   for r in remove_repeated_strings(df, length=length).collect())
    assert found == [(i, *x) for i, x in enumerate(brute_force(texts, length))]


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "abcdefgh" * 2), (1, "abcdefgh" * 2), (None, "0123456789"), (2, None)], "doc_id bigint, text string")
    found = {(r.doc_id, bytes(r.kept)) for r in remove_repeated_strings(df, length=8).collect()}
    assert found == {(1, b""), (None, b"0123456789"), (2, b"")}
    assert remove_repeated_strings(df.limit(0)).count() == 0
