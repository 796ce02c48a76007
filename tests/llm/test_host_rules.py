import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from finishline.llm.host_rules import host_rules
from finishline.llm.statistics import count

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words, lines = re.findall(WORD, text), text.split("\n")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": sum(bool(re.search(WORD, x)) and x in lines[:i] for i, x in enumerate(lines)),
            "n_repeat_words": len(covered), "n_lines": sum(bool(re.search(WORD, x)) for x in lines),
            "n_same_words": sum(a == b for a, b in zip(words, words[1:])), "n_distinct_words": len(set(words)),
            "n_upper": len(re.findall("[A-Z]", text)), "n_digits": len(re.findall("[0-9]", text))}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text("aab #É\n\n\r\t 1|\x1c €", max_size=60), max_size=8))
def test_counts_equal_plain_python(texts):
    found = count(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        plain = plain_counts(text)
        assert plain == {c: int(found[c][i]) for c in plain}


def test_hosts_of_failing_documents_are_rejected(spark):
    """Made-up hosts: one full of short texts, one clean, one with a single document."""
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "bad few words" if i % 10 else good, "spam.example", "x") for i in range(200)]
    rows += [(1000 + i, good if i % 20 else None, "fine.example", "x") for i in range(400)]
    rows += [(2000, good, "new.example", "x"), (2001, good, None, "x"), (None, "", None, "x"), (2002, good, None, "x")]
    found = host_rules(spark.createDataFrame(rows, "doc_id int, text string, source string, kept string"))
    assert len(found.collect()) == len(rows)
    kept = {r.doc_id for r in found.where("kept").collect()}
    assert kept == {1000 + i for i in range(400) if i % 20} | {2000, 2001, 2002}
    assert host_rules(spark.createDataFrame([], "doc_id int, text string, source string")).count() == 0
