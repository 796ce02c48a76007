"""Column text rules against plain Python on random strings (one Spark job for all)."""

import hashlib
import random

from finishline.functions import text as tx

ALPHABET = list("aAbZ9-/ .|") + ["\t", "\n", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", " ", "​",
                                  "　", "é", "İ", "ß", "\x00"]


def test_norm_strip_and_hash_match_python(spark):
    rng = random.Random(11)
    values = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", tx.norm("v").alias("n"), tx.strip("v").alias("s"), tx.slug_hash("v").alias("h")).collect()
    for r in rows:
        v = values[r["i"]]
        assert r["n"] == " ".join(v.split()), repr(v)
        assert r["s"] == v.strip(), repr(v)
        expected = hashlib.md5(v.strip().lower().encode()).hexdigest() if v.strip() else None
        assert r["h"] == expected, repr(v)
