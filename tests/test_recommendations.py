"""Recommendations against a plain version of the two matrix products. All weights are made up for the tests."""

import math
import random

import pytest

from lexiflow.operators.recommend import recommended_items
from lexiflow.plans import stations


def _expected(weights, n):
    rows = {}
    for k, m, w in weights:
        rows.setdefault(k, {})[m] = w
    norm = {k: math.sqrt(sum(w * w for w in r.values())) for k, r in rows.items()}
    out = []
    for k, own in rows.items():
        scores = {}
        for other, theirs in rows.items():
            if norm[k] and norm[other]:
                sim = sum(w * theirs.get(m, 0) for m, w in own.items()) / (norm[k] * norm[other])
                for m, w in theirs.items():
                    scores[m] = scores.get(m, 0) + sim * w
        best = sorted((-(math.floor(s * 1e6 + 0.5) / 1e6), m) for m, s in scores.items() if m not in own)
        out += [(k, i + 1, m, -s) for i, (s, m) in enumerate(best[:n]) if s < 0]
    return sorted(out)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("limits", [{}, {"cell_rows": 60, "block_keys": 7}, {"cell_rows": 1000, "block_keys": 3}])
def test_equals_plain_products(spark, limits):
    rng = random.Random(4)
    weights = [(f"k{k}", f"m{m:02}", rng.randint(-2, 6)) for k in range(30)
               for m in rng.sample(range(50), rng.randint(1, 12)) + ([50] if k % 3 else [])]
    weights += [("zero", "m01", 0), ("zero", "m02", 0), ("alone", "own", 3), ("twin", "own", 3), ("twin", "𠀀", 1), ("twin", "～", 1)]
    df = spark.createDataFrame(weights, "k STRING, m STRING, w BIGINT")
    got = _rows(recommended_items(df, "k", "m", "w", 4, **limits))
    assert [r[:3] for r in got] == [r[:3] for r in _expected(weights, 4)]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in _expected(weights, 4)], abs=1.1e-6)
    assert [r[2] for r in got if r[0] == "alone"] == ["～", "𠀀"]
    assert recommended_items(df.limit(0), "k", "m", "w").collect() == []


def test_station_recommendations(spark, odd):
    totals = {}
    for r in stations.unique_records(spark, odd).where("msg <> ''").collect():
        totals[r.station_id, r.msg] = totals.get((r.station_id, r.msg), 0) + r.weight
    expected = _expected([(s, m, w) for (s, m), w in totals.items()], 5)
    got = _rows(stations.station_recommendations(spark, odd))
    assert got and [r[:3] for r in got] == [r[:3] for r in expected]
    assert not {(r[0], r[2]) for r in got} & totals.keys()
