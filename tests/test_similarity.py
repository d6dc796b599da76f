import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from lexiflow.operators.graph import textrank
from lexiflow.operators.similarity import _block_scorer, block_cosine


def _brute(vectors):
    out = {}
    for a, va in vectors.items():
        for b, vb in vectors.items():
            dot = sum(w * vb.get(f, 0) for f, w in va.items())
            if a != b and dot:
                na = math.sqrt(sum(w * w for w in va.values()))
                nb = math.sqrt(sum(w * w for w in vb.values()))
                out[(a, b)] = dot / (na * nb)
    return out


@pytest.fixture(scope="module")
def vectors(spark):
    rnd = random.Random(7)
    data = {}
    for k in range(40):
        feats = rnd.sample(range(60), rnd.randint(1, 12))
        data[f"k{k:02d}"] = {f"f{f}": rnd.randint(1, 9) for f in feats}
    data["lonely"] = {"only_here": 3}
    rows = [(k, f, w) for k, v in data.items() for f, w in v.items()]
    return data, spark.createDataFrame(rows, "k STRING, f STRING, w BIGINT")


@pytest.mark.parametrize("max_keys", [2000, 7, 2])
def test_all_pairs_match_brute_force(vectors, max_keys):
    data, df = vectors
    expected = _brute(data)
    got = {(r[0], r[1]): r[2] for r in block_cosine(df, "k", "f", "w", max_block_keys=max_keys).collect()}
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(v, rel=1e-12) for k, v in expected.items())
    upper = {(r[0], r[1]) for r in block_cosine(df, "k", "f", "w", upper_only=True, max_block_keys=max_keys).collect()}
    assert upper == {k for k in expected if k[0] < k[1]}


@pytest.mark.parametrize("max_keys", [2000, 5])
def test_top_n_per_key(vectors, max_keys):
    data, df = vectors
    expected = {}
    for (a, b), c in _brute(data).items():
        expected.setdefault(a, []).append((-c, b))
    got = {}
    for r in block_cosine(df, "k", "f", "w", top_n=3, max_block_keys=max_keys).collect():
        got.setdefault(r["key_a"], []).append((r["rank"], r["key_b"]))
    for a, partners in expected.items():
        assert sorted(got[a]) == [(i + 1, b) for i, (_, b) in enumerate(sorted(partners)[:3])]
    assert "lonely" not in got


def test_a_block_pair_stays_small_in_memory():
    rng = np.random.default_rng(3)
    keys, each = 400, 1000
    block = pd.DataFrame({"k": np.arange(keys), "f": [rng.choice(100_000, each, replace=False) for _ in range(keys)],
                          "w": [np.ones(each) for _ in range(keys)], "_blk": np.arange(keys) % 2, "_bi": 0, "_bj": 1})
    tracemalloc.start()
    found = _block_scorer(5, False)(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 5 * keys
    assert peak < 250 * keys * each


def test_textrank_matches_direct_solution(spark):
    rnd = random.Random(5)
    # A large component, a pair of its own and a node without edges.
    edges = {(a, b): rnd.randint(1, 9) for a in range(30) for b in range(a + 1, 30) if rnd.random() < 0.2}
    edges[(30, 31)] = 2
    weights = np.zeros((33, 33))
    for (a, b), w in edges.items():
        weights[a, b] = weights[b, a] = w
    flow = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    expected = np.linalg.solve(np.eye(33) - 0.85 * flow.T, np.full(33, 0.15))
    got = textrank(spark.createDataFrame([(f"n{i}",) for i in range(33)], "node STRING"),
                   spark.createDataFrame([(f"n{a}", f"n{b}", w) for (a, b), w in edges.items()], "a STRING, b STRING, w BIGINT"))
    scores = {r["node"]: r["score"] for r in got.collect()}
    assert len(scores) == 33
    assert all(scores[f"n{i}"] == pytest.approx(v, rel=1e-4) for i, v in enumerate(expected))
