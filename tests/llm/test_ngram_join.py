import random
import re

import pytest

from finishline.llm.components import connected_components
from finishline.llm.ngram_join import Bands, _emit_pieces, _meetings, keep_one, ngram_join

SCHEMA = "doc_id bigint, text string, n_shingles string"


def sets_of(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = [sets_of(r[1], size) for r in rows]
    label, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for r, x in zip(rows, label):
        least[x] = min(least.get(x, r[0]), r[0])
    return sorted((r[0], len(s), least[x], n) for r, s, x, n in zip(rows, sets, label, links))


def copies(seed, n_groups=12, group=9):
    """Made-up texts: groups of copies with random edits, with words shared by all."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(n_groups):
        base = ["The", "Same", "opening", "words"] + rng.choices(vocabulary, k=rng.choice([3, 20, 60, 300]))
        for _ in range(group):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    rng.shuffle(rows)
    return [(100 + i, t, "clash") for i, t in enumerate(rows)]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 60)])
def test_equals_comparing_all_pairs(spark, size, percent):
    rows = copies(percent) + [(1, None, None), (2, "", ""), (3, " \n", ""), (4, "one", ""), (5, "ONE", ""),
                              (6, "one two", ""), (7, "é é x", ""), (8, "w1 " * 5000, ""), (9, "w1 " * 4000, "")]
    found = ngram_join(spark.createDataFrame(rows, SCHEMA), size=size, percent=percent)
    assert sorted(tuple(r)[:4] for r in found.collect()) == brute_force(rows, size, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("finishline.llm.ngram_join.BLOCK_NGRAMS", 700)
    rows = copies(5, 4, 25)
    found = ngram_join(spark.createDataFrame(rows, SCHEMA), size=3, percent=90)
    assert sorted(tuple(r)[:4] for r in found.collect()) == brute_force(rows, 3, 90)


def test_texts_that_only_quote_the_same_passage_are_not_compared(spark):
    rng = random.Random(3)
    quoted = " ".join(f"q{i}" for i in range(60))
    texts = [" ".join(rng.choices([f"w{i}" for i in range(5000)], k=300)) + f" {quoted}" for _ in range(80)]  # made-up texts
    texts.append(texts[0].replace(" q30 ", " other "))
    found = spark.createDataFrame([(t,) for t in texts], "text string").mapInArrow(_emit_pieces(5, 80), "piece bigint, node bigint")
    assert _meetings(found).distinct().count() == 1


def test_empty_table_and_odd_ids(spark):
    assert ngram_join(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", ""), (7, "a b c", ""), (7, "a b c", ""), (7, "x y z", ""), (None, "only null", "")]
    found = ngram_join(spark.createDataFrame(rows, SCHEMA), size=3)
    assert sorted((str(r.doc_id), str(r.component_id), r.n_links) for r in found.collect()) == [
        ("7", "7", 0), ("7", "7", 2), ("7", "7", 2), ("None", "7", 2), ("None", "None", 0)]


def test_linked_sizes_are_in_neighbouring_bands():
    for percent in (50, 80, 90, 100):
        bands = Bands(percent)
        for n in range(1, 400):
            assert bands.of(n * 100 // percent) - bands.of(n) in (0, 1)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(-5, -7), (500, 500), (3, None)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == ({i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {-5: -7, -7: -7, 500: 500})


def test_one_row_of_each_group_stays(spark):
    rows = copies(8, 5) + [(1, None, "a"), (None, None, "b"), (2, "", "c"), (3, "x y z", "d"), (3, "x y z", "d"), (3, "u v w", "e"),
                           (None, "n u l l", "f"), (None, "n u l l", "f"), (None, "other null", "g"), (None, "other null", "g")]
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_shingles", "set_node")
    kept = sorted(map(str, (tuple(r) for r in keep_one(df, size=3, percent=90).collect())))
    label = {r.doc_id: r.component_id for r in ngram_join(spark.createDataFrame(copies(8, 5), SCHEMA), size=3, percent=90).collect()}
    expected = [r for r in rows[:45] if label[r[0]] == r[0]] + rows[45:49] + [rows[50], rows[51], rows[53]]
    assert kept == sorted(map(str, expected))
    assert keep_one(df.limit(0)).count() == 0
