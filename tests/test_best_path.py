"""Best-path segmentation against all possible cuts. Dictionaries and lines are made up for the tests."""

import math
import random

from lexiflow.operators.lattice import best_path_rows
from lexiflow.plans import corpus, inputs

ENTRIES = "word STRING, freq INT"


def _cuts(run):
    if not run:
        yield []
    for k in range(1, len(run) + 1):
        for rest in _cuts(run[k:]):
            yield [run[:k], *rest]


def _expected(run, entries):
    freq = {}
    for word, f in entries:
        freq[word] = max(freq.get(word, 1), f or 1)
    total = max(1, sum(freq.values()))
    cost = lambda w: math.floor(1000 * math.log(total / freq.get(w, 1)) + 0.5)
    return min((c for c in _cuts(run) if all(len(w) == 1 or w in freq for w in c)),
               key=lambda c: (sum(map(cost, c)), len(c), [-len(w) for w in c]))


def _terms(spark, texts, entries):
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id BIGINT, text STRING")
    rows = best_path_rows(lines, spark.createDataFrame(entries, ENTRIES)).orderBy("line_id", "pos").collect()
    out = {k: [] for k in range(len(texts))}
    for r in rows:
        out[r["line_id"]].append(r["word"])
        assert r["pos"] == len(out[r["line_id"]])
    return list(out.values())


def test_mends_greedy_cuts(spark):
    entries = [(w, 100) for w in ("研究", "研究生", "生命", "起源")]
    assert _terms(spark, ["研究生命起源", "The研究生2018，好", None, ""], entries) == [
        ["研究", "生命", "起源"], ["the", "研究生", "2018", "，", "好"], [], []]


def test_equals_all_possible_cuts(spark):
    rng = random.Random(3)
    letters = "一丁七万𠀀"
    entries = [("".join(rng.choice(letters) for _ in range(rng.randint(1, 4))), rng.choice([None, 0, -3, 1, 2, 50, 900]))
               for _ in range(40)] + [(" 一丁", 7), (None, 5), ("abc", 9)]
    runs = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) for _ in range(80)]
    known = [e for e in entries if e[0] is not None]
    assert _terms(spark, runs, entries) == [_expected(run, known) for run in runs]


def test_long_run_and_empty_dictionary(spark, odd):
    text = "研究生命起源" * 5000
    assert _terms(spark, [text], [("研究", 9), ("研究生", 9), ("生命", 9), ("起源", 9)])[0] == ["研究", "生命", "起源"] * 5000
    rows = lambda df: sorted(map(tuple, df.collect()))
    none = spark.createDataFrame([], ENTRIES)
    assert rows(best_path_rows(inputs.corpus(spark, odd), none)) == rows(corpus.segment(spark, odd))


def test_lines_stay_whole_until_cut(spark):
    entries = spark.createDataFrame([("研究", 9), ("生命", 9)], ENTRIES)
    lines = spark.createDataFrame([(1, "研究 生命5〇一"), (1, "研究 生命5〇一"), (None, "生命力ab"), (None, "研"), (2, " ")],
                                  "line_id BIGINT, text STRING")
    found = best_path_rows(lines, entries)
    # Rows that share a key, or have none, are numbered one by one.
    assert sorted(map(tuple, found.select("line_id", "pos", "word").collect()), key=repr) == sorted(
        2 * [(1, 1, "研究"), (1, 2, "生命"), (1, 3, "5〇"), (1, 4, "一")]
        + [(None, 1, "生命"), (None, 2, "力"), (None, 3, "ab"), (None, 1, "研")], key=repr)
    # Terms come out of the last step in place, not sorted back into their lines.
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
