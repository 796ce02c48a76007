"""Held-out accuracy on made-up texts: languages are alphabets with their own frequent syllables."""

import random

import numpy as np
from pyspark.sql import functions as F

from finishline.llm import language_id, quality_classifier

SYLLABLES = {"xa": ["the", "an", "re", "ing", "ou"], "xb": ["der", "ung", "sch", "ein", "ü"], "xc": ["ão", "do", "que", "ar", "os"]}


def text(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.choice([1, 2, 3]))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, SYLLABLES[k], rng.choice([5, 50, 300])), k, "x") for i in range(900) for k in [rng.choice(list(SYLLABLES))]]
    odd = [(2000, None, "xa", ""), (2001, "12 345 !", "xa", ""), (2002, "", None, ""), (2003, "the and", None, "")]
    df = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, lang_pred string")
    model = language_id.fit(df.where("doc_id % 4 <> 2"))
    found = language_id.identify(df, model).join(df.select("doc_id", "lang"), "doc_id")
    assert model.languages == ["xa", "xb", "xc"] and found.count() == len(rows) + 4
    assert found.where("doc_id % 4 = 2 and doc_id < 2000").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97
    assert {r.doc_id for r in found.where("lang_pred = 'und'").collect()} == {2000, 2001, 2002}
    assert found.where("score < 0 or score > 1 or score is null").count() == 0
    nothing = language_id.fit(df.limit(0))
    assert language_id.identify(df.limit(3), nothing).where("lang_pred = 'und'").count() == 3


def test_copies_of_one_text_do_not_hide_a_language(spark):
    rng = random.Random(3)
    rows = [(text(rng, SYLLABLES[k], 50), k) for k, n in (("xa", 300), ("xb", 300), ("xc", 100)) for _ in range(n)]
    df = spark.createDataFrame(rows, "text string, lang string")
    copies = spark.range(50_000).select(F.lit(text(rng, SYLLABLES["xc"], 50)).alias("text"), F.lit("xc").alias("lang"))
    model = language_id.fit(df.unionByName(copies), most_texts=300)
    new = spark.createDataFrame([(i, text(rng, SYLLABLES["xc"], 50)) for i in range(50)], "doc_id bigint, text string")
    assert language_id.identify(new, model).where("lang_pred = 'xc'").count() > 45


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    good = lambda: text(rng, SYLLABLES["xa"], rng.choice([20, 100, 500])).capitalize() + "."
    bad = [lambda: good().upper().replace(" ", "!! "), lambda: (good().split()[0] + " ") * 90, lambda: good().replace(" ", "### ")]
    rows = [(i, q, good() if q else rng.choice(bad)()) for i in range(800) for q in [int(rng.random() < 0.8)]]
    df = spark.createDataFrame(rows + [(3000, None, None), (3001, None, ""), (3002, 1, None)], "doc_id bigint, quality int, text string")
    model = quality_classifier.fit(df.where("doc_id % 4 <> 2"))
    found = quality_classifier.score_quality(df, model).join(df, "doc_id")
    assert found.count() == len(rows) + 3 and found.where("score between 0 and 1").count() == len(rows) + 3
    assert found.where("doc_id % 4 = 2 and doc_id < 3000").agg(F.avg(F.expr("int((score >= 0.7) = (quality = 1))"))).first()[0] > 0.97
    kept = quality_classifier.keep_good(df, model, 0.7)
    assert kept.columns == df.columns and kept.count() == found.where("score >= 0.7").count()


def test_labels_of_one_class_or_none():
    x = np.random.default_rng(0).normal(size=(5, 3))
    for label, low, high in ((np.ones(5), 0.7, 1), (np.zeros(5), 0, 0.3), (np.zeros(0), 0.4, 0.6)):
        scores = quality_classifier.train(x[:len(label)], label).scores(x)
        assert ((low <= scores) & (scores <= high)).all()
