"""Texts written almost the same, against a comparison of all pairs. Texts are made up for the tests."""

import math
import random
from collections import Counter

import pytest
from lexiflow.plans import stations


def _cosines(left, right, percent):
    def vector(text):
        return Counter(zip(text, text[1:]))

    out, vectors = {}, {t: vector(t) for t in {*left, *right}}
    lengths = {t: sum(n * n for n in v.values()) for t, v in vectors.items()}
    for a in left:
        for b in right:
            dot = sum(n * vectors[b].get(p, 0) for p, n in vectors[a].items())
            squares = lengths[a] * lengths[b]
            if dot and dot * dot * 10_000 >= percent ** 2 * squares:
                out[a, b] = dot / math.sqrt(squares)
    return out


def test_messages_and_corpus(spark, sf0001):
    demand, supply = ({r["title"]: r for r in df.collect()} for df in stations._titles(spark, sf0001))
    expected = _cosines(demand.keys() - supply.keys(), supply.keys(), 70)
    got = stations.message_near_titles(spark, sf0001).collect()
    assert {(r["title"], r["corpus_title"]) for r in got} == expected.keys() and len(got) == len(expected)
    assert all((r["records"], r["lines"]) == (demand[r["title"]]["records"], supply[r["corpus_title"]]["lines"]) for r in got)
