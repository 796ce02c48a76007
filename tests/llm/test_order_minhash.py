import random

from pyspark.sql import functions as F

from finishline.llm.order_minhash import BINS, add_fingerprint, as_text, likeness


def compare(spark, pairs):
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string").withColumn("words", F.lit(1))
    df = add_fingerprint(add_fingerprint(df, "a", "fa"), "b", "fb")
    return df.select("id", "fa", "fb", likeness("fa", "fb").alias("like"), as_text("fa").alias("text"), "words").orderBy("id").collect()


def test_likeness_follows_edits_and_order(spark):
    """Made-up texts of random words."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    text = rng.sample(words, 1500)
    few = [w if rng.random() > 0.02 else "#" for w in text]
    many = [w if rng.random() > 0.3 else "#" for w in text]
    pieces = [text[i:i + 10] for i in range(0, 1500, 10)]
    rng.shuffle(pieces)
    moved = sum(pieces, [])
    join = " ".join
    same, a, b, c, other = (r.like for r in compare(spark, [(join(text), join(x)) for x in (text, few, many, moved, rng.sample(words, 1500))]))
    assert same == 1 and 0.8 < a < 1 and 0.05 < b < a - 0.3 and c < a - 0.2 and other < 0.1


def test_repetitions_count(spark):
    rows = compare(spark, [("a b " * 50, "a b " * 50), ("a b " * 50, "a b " * 500), ("x " * 20000, "x " * 20000)])
    assert rows[0].like == 1 and rows[1].like < 0.6 and rows[2].like == 1 and len(rows[2].fa) == BINS


def test_odd_texts(spark):
    rows = compare(spark, [(None, ""), ("", " \n\t"), ("one", "one"), ("one", None), ("one two", "two one"), ("é  \n漢", "é 漢")])
    assert [r.like for r in rows] == [1, 1, 1, 0, 0, 1] and rows[0].fa == [] and rows[0].text == ""
    assert len(rows[2].text) == 8 * len(rows[2].fa) and rows[0].words == 1
    assert add_fingerprint(spark.createDataFrame([], "text string")).count() == 0


def test_texts_without_spaces(spark):
    """Made-up texts of random characters, some outside the basic plane; the first third of the other text replaces the last third."""
    rng = random.Random(4)
    make = lambda n: "".join(chr(rng.choice([rng.randrange(0x4E00, 0x5200), rng.randrange(0x20000, 0x20100)])) for _ in range(n))
    rows = [(make(n), make(n)) for n in (60, 300, 3000)]
    edited = compare(spark, [(a, a[:-len(a) // 3] + b[:len(a) // 3]) for a, b in rows])
    assert all(0.2 < r.like < 0.9 for r in edited) and all(r.like < 0.1 for r in compare(spark, rows))
