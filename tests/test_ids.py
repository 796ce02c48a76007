"""Ids of new rows: distinct, above the stored ones, repeatable, and kept once given."""

from finishline.functions.ids import assign_ids


def test_known_keys_keep_their_ids(spark):
    rows = spark.range(1000).selectExpr("id % 40 AS a", "id AS b")
    first = {(r.a, r.b): r.id for r in assign_ids(rows.where("b % 3 = 0"), ["a", "b"], 70).collect()}
    assert len(set(first.values())) == len(first) == 334 and min(first.values()) > 70
    again = {(r.a, r.b): r.id for r in assign_ids(rows.where("b % 3 = 0").repartition(5), ["a", "b"], 70).collect()}
    assert again == first
    known = spark.createDataFrame([(*k, i) for k, i in first.items()], "a long, b long, id long")
    later = {(r.a, r.b): r.id for r in assign_ids(rows.where("b % 2 = 0"), ["a", "b"], 70, known=known).collect()}
    assert len(later) == len(set(later.values())) == 500
    assert all(i == first[k] if k in first else i > max(first.values()) for k, i in later.items())
