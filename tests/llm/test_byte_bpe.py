import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from finishline.llm.byte_bpe import VOCABULARY, PerfectHash, codec, decode_ids, encode_texts, hash_all
from finishline.llm.tokens import SPLIT, parse_ranks, vocabulary_file

CONTENT = vocabulary_file(VOCABULARY)
LIBRARY = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=parse_ranks(CONTENT), special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("aeh in'tsll  \n\t19é漢🙂", max_size=200) | st.text("aeh in'tsll  \n\t19éß#—", max_size=200))
def test_ids_equal_the_librarys_and_decode_to_the_text(text):
    ids = codec(CONTENT).encode([text])[0]
    assert ids.tolist() == LIBRARY.encode_ordinary(text)
    assert codec(CONTENT).decode(ids) == text.encode()


@pytest.mark.parametrize("n", [1, 2, 3, 10, 5000])
def test_perfect_hash_gives_every_key_its_own_slot(n):
    hashes = hash_all([str(i).encode() for i in range(n)])
    assert sorted(PerfectHash.build(hashes)(hashes).tolist()) == list(range(n))


def test_tables(spark, monkeypatch):
    texts = [None, "", "It's  <|endoftext|> ümläut\n\n x", "a" * 30000, " ".join(map(str, range(30000))), "same", "same"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "text ids", "1 decoded")
    rows = decode_ids(encode_texts(df)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == LIBRARY.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert decode_ids(encode_texts(df.limit(0))).count() == 0


def test_a_full_memory_starts_anew(monkeypatch):
    monkeypatch.setattr("finishline.llm.byte_bpe.REMEMBERED", 50)
    own = codec(CONTENT)
    for i in range(20):
        text = " ".join(f"w{j}x" for j in range(i, i + 30))
        assert np.array_equal(own.encode([text])[0], LIBRARY.encode_ordinary(text))
