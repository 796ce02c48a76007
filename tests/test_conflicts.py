"""Contradictions of place and time against all pairs. All results are made up."""

import random

import pandas as pd
import pytest

from finishline.operators import conflicts
from helpers import warehouse


@pytest.mark.parametrize("small, ranges", [(5000, 200), (20, 6)])
def test_equals_all_pairs(spark, monkeypatch, small, ranges):
    """Also for races cut into ranges; one has a place and a time that many results share."""
    monkeypatch.setattr(conflicts, "SMALL_RACE", small)
    monkeypatch.setattr(conflicts, "RANGES", ranges)
    draw = random.Random(5)
    rows = [(i, 1, m, 1, max(0, p + draw.choice([0, 0, 0, 9, -30])) if m < 3 else draw.choice([7, 7, 7, p]), None, "Ana", None, None,
             (draw.choice([p // 2, p, 50]) if m < 3 else draw.choice([60, p])) * 1_000_000, None)
            for i, (m, p) in enumerate((m, p) for m in (1, 2, 3) for p in range(1, 120 if m > 1 else 12))]
    able = [r for r in rows if r[4] > 0 and r[9] > 0]
    expected = {r[0]: n for r in able if (n := sum(o[2] == r[2] and (o[4] - r[4]) * (o[9] - r[9]) < 0 for o in able))}
    found = conflicts.result_order_conflicts(warehouse(spark, result=rows).result).collect()
    assert len(found) == len(expected) and {r.result_id: r.conflicts for r in found} == expected


def test_races_in_one_call_do_not_contradict_each_other():
    """Two races of two results each; only those of the second contradict."""
    rows = pd.DataFrame({"id": [1, 2, 3, 4], "modality_id": [1, 1, 2, 2], "range": "{0}", "place": [1, 2, 1, 2], "time": [50, 60, 9, 8], "sign": 1})
    assert conflicts._within(rows).conflicts.tolist() == [0, 0, 1, 1]
