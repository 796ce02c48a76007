"""Filling new tables: what is refused, and that nothing else is. All rows are made up."""

import random

from finishline.operators import audit, intake
from helpers import warehouse


def plainly(rows, keys):
    """Take rows in one by one."""
    seen, refused = [set() for _ in keys], set()
    for row in sorted(rows, key=lambda r: (r["id"], r["_row"])):
        values = [tuple(row[c] for c in key) for key in keys]
        if any(v in s for v, s in zip(values, seen) if None not in v):
            refused.add(row["_row"])
        else:
            for v, s in zip(values, seen):
                s.add(v)
    return refused


def test_a_refused_row_blocks_no_later_row(spark):
    draw = random.Random(1)
    keys = [["id"], ["a"], ["b", "c"]]
    rows = [{"id": draw.randrange(150), "_row": i, "a": draw.choice([None, *range(90)]), "b": draw.choice([None, *range(12)]), "c": draw.randrange(9)}
            for i in range(200)]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], "id long, _row long, a int, b int, c int")
    found = [r["_row"] for r in intake.repeated_keys(frame, keys).collect()]
    assert len(found) == len(set(found)) and set(found) == plainly(rows, keys)


def test_reasons_and_cascade(spark):
    at = None
    stored = warehouse(
        spark, state=[(1, "São Paulo", "SP"), (2, "São Paulo", "XX"), (3, "Bahia", "XX"), (4, None, "RJ")],
        city=[(1, "Santos", 1), (2, "Ilhéus", 2), (3, "Santos", 1), (4, "Salvador", 3)],
        event=[(1, "a", "h1", "A", 1, 1, at)], category=[(1, "GERAL"), (2, "GERAL")])
    tables = dict(stored.items())
    taken, refused = intake.take_in(tables)
    # State 2 repeats a name, so its code is free for state 3; its city goes with it.
    assert sorted(map(tuple, refused.collect())) == [
        ("wh_category", 2, "key"), ("wh_city", 2, "parent"), ("wh_city", 3, "key"), ("wh_event", 1, "column"),
        ("wh_state", 2, "key"), ("wh_state", 4, "column")]
    assert audit.audit_warehouse(taken).isEmpty()
    assert [r["id"] for r in taken["city"].orderBy("id").collect()] == [1, 4]
