"""The warehouse folder: repeatable creation, idempotent batch rewrites, committed-only reads."""

# The warehouse rows below are made up for the tests.

import os

from finishline.schemas import WAREHOUSE_TABLES
from finishline.sources import warehouse as W
from helpers import warehouse


def test_create_tables_twice_changes_nothing(spark, scratch):
    loc = os.path.join(scratch, "wh")
    W.create_tables(spark, loc)
    W.create_tables(spark, loc)
    wh = W.read_warehouse(spark, loc)
    assert W.last_batch(spark, loc) == 0 and W.is_committed(spark, loc, 0) and not W.is_committed(spark, loc, 1)
    for t in WAREHOUSE_TABLES:
        assert wh.table(t).count() == 0


def test_rewriting_a_batch_replaces_it(spark, scratch):
    loc = os.path.join(scratch, "wh")
    base = warehouse(spark, state=[(1, "São Paulo", "SP")])
    first = warehouse(spark, state=[(2, "Bahia", "BA")], city=[(1, "Salvador", 2)])
    retry = warehouse(spark, state=[(2, "Bahia", "BA")], city=[(1, "Salvador", 2), (2, "Ilhéus", 2)])
    W.write_batch(spark, loc, 1, {"state": first.state, "city": first.city})
    W.write_batch(spark, loc, 1, {"state": retry.state, "city": retry.city})
    wh = W.read_warehouse(spark, loc, base=base)
    assert sorted(r["abbreviation"] for r in wh.state.collect()) == ["BA", "SP"]
    assert sorted(r["name"] for r in wh.city.collect()) == ["Ilhéus", "Salvador"]


def test_latest_version_of_a_changed_row_wins(spark, scratch):
    loc = os.path.join(scratch, "wh")
    base = warehouse(spark, state=[(1, "Sao Paulo", "SP")])
    W.write_batch(spark, loc, 1, {"state": warehouse(spark, state=[(1, "São Paulo", "SP")]).state})
    assert [r["name"] for r in W.read_warehouse(spark, loc, base=base).state.collect()] == ["São Paulo"]
    assert [r["name"] for r in W.read_warehouse(spark, loc, base=base, upto_batch=0).state.collect()] == [
        "Sao Paulo"]
