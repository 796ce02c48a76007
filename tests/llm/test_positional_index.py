"""Benchmark passages found through the index, against a plain search. All texts are made up."""

import random
import re

from pyspark.sql import functions as F

from finishline.llm.positional_index import FILE_BLOCKS, build_index, find_contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plainly(documents, items, length):
    rows = []
    for doc_id, text in documents:
        found, hit, named = words(text), set(), set()
        for item_id, item in items:
            sought = words(item)
            n = min(length, len(sought))
            for i in range(len(sought) - n + 1 if n else 0):
                for j in range(len(found) - n + 1):
                    if found[j:j + n] == sought[i:i + n]:
                        hit |= set(range(j, j + n))
                        named.add(str(item_id))
        rows.append((doc_id, len(found), len(hit), sorted(named)))
    return sorted(rows, key=repr)


def made_up():
    """Texts of few different words, so that runs of them meet often, and pieces of items in some."""
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choices(["a", "b", "C", "été", "x1"], [9, 3, 2, 1, 1], k=n))
    items = [(i, text(draw.choice([1, 3, 4, 5, 9, 20]))) for i in range(30)] + [(100, None), (101, "..."), (7, "twice the same id")]
    documents = [(i, text(draw.choice([0, 1, 3, 30, 200]))) for i in range(60)]
    documents += [(i, f"{text(9)}, {items[i][1]}. {text(9)}") for i in range(30)]
    return documents + [(None, "twice the SAME id"), (70, None), (71, ""), (72, "a b"), (72, "a b")], items


def test_equals_plain_search(spark):
    documents, items = made_up()
    found = find_contamination(spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
                               spark.createDataFrame(items, "item_id long, text string").repartition(2), length=4)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=repr) == plainly(documents, items, 4)


def test_near_matches_have_words_a_little_off_their_place(spark):
    items = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    documents = [(1, "so one two three four five it is"), (2, "one two and three four five"), (3, "two one three five four"),
                 (4, "one two " + "and " * 9 + "three four five"), (5, "one two three"), (6, "four five")]
    found = find_contamination(spark.createDataFrame(documents, "doc_id long, text string").coalesce(1), items, length=5, slack=1)
    assert {r.doc_id: (r.n_hit, r["items"], r.near_items) for r in found.collect()} == {
        1: (5, ["1"], []), 2: (0, [], ["1"]), 3: (0, [], ["1"]), 4: (0, [], []), 5: (0, [], []), 6: (0, [], [])}


def test_empty_tables_and_clashing_columns(spark):
    documents = spark.createDataFrame([(1, "a b c", 3, "x")], "doc_id long, text string, block int, items string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_contamination(documents, items).collect()] == [(3, 0, [])]
    assert find_contamination(documents.limit(0), documents.select("text", "doc_id"), item_column="doc_id").collect() == []


def test_no_file_of_the_index_has_many_blocks(spark):
    text = F.concat(F.col("id").cast("string"), F.repeat(F.lit(" word"), 300_000))  # so long that each is a block
    index = build_index(spark.range(0, 20, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text")))
    counts = [r["count"] for r in index.groupBy(F.input_file_name()).count().collect()]
    assert sum(counts) == 20 and max(counts) <= FILE_BLOCKS
