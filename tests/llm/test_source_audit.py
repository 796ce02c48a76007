"""Differences of sources against a plain version over dense counts. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from finishline.llm import source_audit


def plainly(documents, least, smoothing, most_terms):
    langs, counts, spread = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in documents:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
        langs[lang].add(source)
        counts[lang, source].update(found)
        spread[lang].update(set(found))
    rows = []
    for lang, sources in langs.items():
        kept = [t for t, n in spread[lang].items() if n >= least]

        def shares(n):
            total = sum(n[t] for t in kept) + smoothing * len(kept)
            return {t: 1 + 10 ** 9 * (n[t] + smoothing) // total for t in kept}

        every = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(every[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > every[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
                rows += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(rows)


@pytest.mark.parametrize("run_counts", [1 << 20, 20])
def test_equals_plain_version(spark, monkeypatch, run_counts):
    """Also when hardly any counts fit in memory, so that there are many runs."""
    draw = random.Random(2)
    vocabulary = ["The", "cat", "été", "naïve", "x", "语言", "don't", "a1b", *(f"w{chr(97 + i)}" for i in range(20))]
    documents = [(" ".join(draw.choices(vocabulary, range(len(vocabulary), 0, -1), k=draw.randrange(30))), draw.choice(["en", "fr", None]),
                  draw.choice(["a", "b", "B", "ç", None])) for _ in range(300)]
    documents += [(None, "de", "a"), ("", "de", "b"), ("alone", "it", "only"), ("cat " * 500, "en", "a"), ("cat " * 500, "en", "a")]
    monkeypatch.setattr(source_audit, "RUN_COUNTS", run_counts)
    frame = spark.createDataFrame(documents, "text string, lang string, source string").repartition(4)
    found = source_audit.audit_sources(frame, least_documents=10, most_terms=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plainly(documents, 10, 5, 4)


def test_empty_table(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], "text string, lang string, source string, term int")).collect() == []
