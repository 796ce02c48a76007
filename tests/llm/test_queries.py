"""The operators as they run over a folder of tables: settings, digests and the held-out part. All texts are made up."""

import hashlib
import random
import zlib

import pytest

from finishline.llm import queries

SECRET = "password = hunter2hunter2"  # made up for the test


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with a column named like one of the labels, some with a passage of 450 bytes, others with one of 390."""
    draw = random.Random(6)
    make = lambda n: "".join(draw.choices("abcdefghij klmno pqrst", k=n))
    long, short = make(450), make(390)
    texts = [f"{make(600)}{i // 5} {({0: long, 1: short}.get(i % 5, SECRET))} {i // 5}{make(50)}" for i in range(40)] + [None, ""]
    rows = [(i, text, "en" if i % 2 else "fr", "source", "clash") for i, text in enumerate(texts)]
    at = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality string").write.parquet(f"{at}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(40)], "doc_id long, quality int").write.parquet(f"{at}/labels.parquet")
    spark.createDataFrame([(1, texts[0][:300]), (2, "nowhere to be found")], "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
    return at, dict(enumerate(texts)), long


def test_only_strings_of_400_bytes_are_removed(spark, folder):
    at, texts, passage = folder
    for r in queries.documents_without_repeats(spark, at).collect():
        text = texts[r.doc_id] or ""
        assert r.n_bytes == len(text)
        if passage in text:
            assert (r.n_removed, r.n_spans) == (452, 1)  # with the blanks round it; a digit behind them differs
            assert r.kept_sha256 == sha256(text.replace(f" {passage} ", "").encode())
        else:
            assert (r.n_removed, r.n_spans, r.kept_sha256) == (0, 0, sha256(text.encode()))


def test_a_fixed_quarter_is_held_out(spark, folder):
    at, texts, _ = folder
    expected = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    quality = queries.document_quality(spark, at).collect()
    assert {r.doc_id: r.held_out for r in quality} == expected and all(r.predicted == (r.score >= 0.7) for r in quality)
    assert {r.doc_id: r.held_out for r in queries.document_languages(spark, at).collect()} == expected


def test_digest_of_secrets(spark, folder):
    at, texts, _ = folder
    for r in queries.document_secrets(spark, at).collect():
        start = (texts[r.doc_id] or "").find(SECRET)
        assert r.n_assign == int(start >= 0)
        assert r.base_sha256 == sha256(f"assign:{start}:{start + len(SECRET)}".encode() if start >= 0 else b"")


def test_digest_of_benchmark_items(spark, folder):
    at, texts, _ = folder
    found = {r.doc_id: r for r in queries.contaminated_documents(spark, at).collect()}
    assert found.keys() == texts.keys() and [i for i, r in found.items() if r.contaminated] == [0]
    assert (found[0].n_items, found[0].items_sha256, found[1].items_sha256) == (1, sha256(b"1"), sha256(b""))


def test_drawn_documents_and_sources(spark, folder):
    at, texts, _ = folder
    ranks = [r["rank"] for r in queries.documents_like_benchmark(spark, at).collect()]
    assert len(ranks) == len(texts) and sorted(filter(None, ranks)) == [1, 2, 3, 4]
    assert {r.part for r in queries.source_differences(spark, at).collect()} <= {"pair", "term"}
