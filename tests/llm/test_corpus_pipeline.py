import os
import random

import corpus_pipeline
from finishline.llm import mixing
from finishline.llm.byte_bpe import decode_ids
from finishline.sources.tables import read_table


def test_the_mixed_order_outlives_files_of_unequal_size(spark, scratch):
    """Made-up documents: the later a source's turn, the longer its texts, so that later files are larger."""
    rows = [(i, f"{i} " + "word " * 10 * 4 ** (i % 6), f"s{i % 6}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        expected = [r.doc_id for r in mixing.mix_sources(docs, mixing.tempered_weights(docs)).collect()]
        corpus_pipeline.mix_sources(spark, docs, "").write.parquet(path := os.path.join(scratch, "mixed"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) > 3
    found = corpus_pipeline.encode(spark, spark.read.parquet(path), "").collect()
    assert [r.doc_id for r in found] != expected
    assert [r.doc_id for r in sorted(found, key=lambda r: r.position)] == expected
    assert all(len(r.ids) > 0 for r in found)


def test_all_stages_over_a_folder(spark, scratch):
    """Made-up documents of random words: good and bad ones, near copies with a later id, and one in ten with an invented password."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices(["the", "an", "re", "ing", "ou"], k=rng.choice([1, 2, 3])))
    texts = {i: f"{' '.join(word() for _ in range(rng.choice([100, 400])))}{' password = hunter2hunter2 ' if i % 10 == 0 else ' '}end." for i in range(240)}
    copies = {1000 + i: f"{texts[i]} again" for i in range(0, 240, 6)}
    bad = {2000 + i: " ".join(word() for _ in range(100)).upper().replace(" ", "### ") for i in range(80)}
    rows = [(i, t, f"s{i % 3}", i // 2000) for i, t in (texts | copies | bad).items()]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, quality int")
    df.write.parquet(os.path.join(scratch, "documents.parquet"))
    df.selectExpr("doc_id", "1 - quality quality").where("doc_id % 4 <> 2").write.parquet(os.path.join(scratch, "labels.parquet"))
    assert read_table(spark, scratch, "documents").count() == len(rows)

    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "ids", "position"]
    position = {r.doc_id: r.position for r in found.collect()}
    assert position.keys() == texts.keys() and len(set(position.values())) == len(texts)
    for r in decode_ids(found.select("doc_id", "ids")).collect():
        assert bytes(r.decoded).decode() == texts[r.doc_id].replace("password = hunter2hunter2", "[SECRET]")
