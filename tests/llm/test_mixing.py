import math

import pytest

from finishline.llm.mixing import mix_sources, schedule, tempered_weights


@pytest.mark.parametrize("weights", [[1], [0.5, 0.3, 0.2], [1] * 21, [i + 1 for i in range(20)], [1e9, 1, 1], [1000, *[1] * 700], [(i + 1) ** -0.5 for i in range(500)]])
def test_no_source_is_ever_a_whole_block_off_its_weight(spark, weights):
    turns, total = 5000, math.fsum(weights)
    sources = [(str(i), math.ceil(w / total * turns) + 1, float(w)) for i, w in enumerate(weights)]
    rows = sorted(map(tuple, schedule(spark.createDataFrame(sources, "source string, blocks bigint, weight double")).collect()))
    assert len(rows) == sum(blocks for _, blocks, _ in sources) and [r[0] for r in rows[:turns]] == list(range(turns))
    had = [0] * len(weights)
    for turn, source in rows[:turns]:
        had[int(source)] += 1
        assert all(abs(n - w / total * (turn + 1)) < 1 + 1e-6 for n, w in zip(had, weights))


def test_every_source_has_its_own_weight(spark):
    """Made-up documents: 600 sources of one block each, one of 300 blocks, and rows without a source."""
    rows = [(i, "x" * 10, f"s{i}") for i in range(600)] + [(i, "x" * 10, "big" if i % 4 else None) for i in range(600, 1000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = {r.source: r.weight for r in tempered_weights(df).collect()}
    assert len(weights) == 602 and weights["s599"] == 1 and weights["big"] == 300 ** 0.5 and weights[None] == 10
    turns = {r.doc_id: r.mix_turn for r in mix_sources(df, tempered_weights(df), block_chars=10).collect()}
    assert len(set(turns.values())) == 1000 and max(turns[i] for i in range(600)) < 600 + 10 + 300 ** 0.5 + 1


def test_mixed_text_has_the_target_shares(spark):
    """Made-up documents: one source has most of them, and two have no weight."""
    source = lambda i: None if i % 50 == 1 else "new" if i % 50 == 2 else "big" if i % 10 else "small"
    rows = [(i, "x" * (50 + i * 7 % 100), source(i), i) for i in range(4000)] + [(5000, None, "big", 0), (5000, None, "big", 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, nth bigint")
    found = mix_sources(df, {"big": 3, "small": 1}, block_chars=500, others_weight=1).collect()
    assert sorted(tuple(r)[:4] for r in found if r.text) == rows[:4000] and len(found) == len(rows)
    assert [r.mix_turn for r in found] == sorted(r.mix_turn for r in found)
    had, total = {}, 0
    for r in found[:600]:
        key = r.source if r.source in ("big", "small") else "others"
        had[key], total = had.get(key, 0) + len(r.text or "x"), total + len(r.text or "x")
        assert all(abs(had.get(k, 0) - total * w) < 3 * 500 for k, w in (("big", 0.6), ("small", 0.2), ("others", 0.2)))
    assert found == mix_sources(df.repartition(7), {"big": 3, "small": 1}, block_chars=500, others_weight=1).collect()


def test_no_rows_and_no_weights(spark):
    df = spark.createDataFrame([(1, "a", None)], "doc_id bigint, text string, source string")
    assert mix_sources(df, tempered_weights(df)).count() == 1
    assert mix_sources(df.limit(0), {"a": 1.0}).count() == 0
    with pytest.raises(ValueError):
        mix_sources(df, {"a": 0.0})
