import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from lexiflow.operators.topics import topic_words
from lexiflow.operators.vectors import cluster_by_profile, context_vectors, count_vectors, nearest_neighbours, vocabulary
from lexiflow.plans import corpus


def _brute_discovery(texts, dictionary, max_len, min_count, min_cohesion, min_entropy):
    import regex
    runs = [r for t in texts for r in regex.findall(r"\p{Han}+", t.lower())]
    grams, left, right = Counter(), {}, {}
    for run in runs:
        for n in range(1, max_len + 1):
            for i in range(len(run) - n + 1):
                g = run[i:i + n]
                grams[(g, n)] += 1
                left.setdefault(g, Counter())[run[i - 1] if i > 0 else ""] += 1
                right.setdefault(g, Counter())[run[i + n] if i + n < len(run) else ""] += 1
    totals = Counter()
    for (g, n), c in grams.items():
        totals[n] += c
    p = {g: c / totals[n] for (g, n), c in grams.items()}

    def entropy(counter):
        t = sum(counter.values())
        return -sum(c / t * math.log(c / t) for c in counter.values())

    out = {}
    for (g, n), c in grams.items():
        if n < 2 or c < min_count or g in dictionary:
            continue
        coh = min(math.log(p[g] / (p[g[:s]] * p[g[s:]])) for s in range(1, len(g)))
        le, re_ = entropy(left[g]), entropy(right[g])
        if coh >= min_cohesion and le >= min_entropy and re_ >= min_entropy:
            out[g] = (c, coh, le, re_)
    return out


def test_nearest_neighbours_match_numpy(spark):
    rnd = np.random.default_rng(5)
    vecs = {f"w{i:03d}": rnd.normal(size=6) for i in range(120)}
    items = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in vecs.items()],
                                  "word STRING, vector ARRAY<DOUBLE>").repartition(4)
    queries = spark.createDataFrame([("w001",), ("w050",), ("absent",)], "word STRING")
    got = {}
    for r in nearest_neighbours(items, queries, k=5).collect():
        got.setdefault(r["query"], []).append((r["rank"], r["neighbour"], r["cosine"]))
    assert set(got) == {"w001", "w050"}
    for q, found in got.items():
        sims = {k: float(np.dot(vecs[q], v) / (np.linalg.norm(vecs[q]) * np.linalg.norm(v)))
                for k, v in vecs.items() if k != q}
        best = sorted(sims, key=lambda k: (-sims[k], k))[:5]
        found.sort()
        assert [n for _, n, _ in found] == best
        assert [c for _, _, c in found] == pytest.approx([sims[k] for k in best])


def test_words_in_the_same_company_are_neighbours(spark):
    # Made-up lines: "sofa" and "couch" share their neighbours, as do "rain" and "snow".
    rnd = random.Random(2)
    company = {"sofa": "room", "couch": "room", "rain": "sky", "snow": "sky"}
    lines = []
    for _ in range(400):
        word = rnd.choice(list(company))
        lines.append(([f"{company[word]}{rnd.randint(1, 6)}", word, f"{company[word]}{rnd.randint(1, 6)}",
                       f"any{rnd.randint(1, 20)}"],))
    pairs = corpus.cooccurrence_pairs(spark.createDataFrame(lines, "words ARRAY<STRING>"))
    vectors = context_vectors(pairs.groupBy("word_a", "word_b").agg(F.count("*").alias("cnt")))
    asked = spark.createDataFrame([(w,) for w in company], "word STRING")
    best = {r["query"]: r["neighbour"] for r in nearest_neighbours(vectors, asked, k=1).collect()}
    assert best == {"sofa": "couch", "couch": "sofa", "rain": "snow", "snow": "rain"}


def test_count_vectors_hold_every_word_once(spark):
    counts = spark.createDataFrame([("d1", "b", 2), ("d1", "a", 1), ("d2", "c", 5), ("d2", "a", 3)],
                                   "doc STRING, word STRING, cnt BIGINT")
    vocab = vocabulary(counts)
    assert [tuple(r) for r in vocab.orderBy("id").collect()] == [("a", 0), ("b", 1), ("c", 2)]
    vectors = {r["doc"]: r["features"].toArray().tolist() for r in count_vectors(counts, "doc", vocab).collect()}
    assert vectors == {"d1": [1.0, 2.0, 0.0], "d2": [3.0, 0.0, 5.0]}
    assert count_vectors(counts, "doc", vocab).where(F.col("doc").isNull()).count() == 0


def test_profiles_with_disjoint_vocabularies_cluster_apart(spark):
    rnd = random.Random(11)
    group_a, group_b = ["sun", "sea", "sky", "sand"], ["月亮", "星河", "云海", "山川"]
    rows = []
    for i in range(12):
        words = group_a if i % 2 == 0 else group_b
        for w in words:
            rows.append((f"s{i:02d}", w, rnd.randint(1, 20)))
    counts = spark.createDataFrame(rows, "key STRING, word STRING, cnt BIGINT")
    got = {r["key"]: r["cluster"] for r in cluster_by_profile(counts, "key", 2).collect()}
    evens = {got[k] for k in got if int(k[1:]) % 2 == 0}
    odds = {got[k] for k in got if int(k[1:]) % 2 == 1}
    assert len(evens) == 1 and len(odds) == 1 and evens != odds


def test_topics_fitted_in_many_blocks_separate(spark):
    """Made-up documents that each draw on one of two sets of words; one document has no name."""
    rows = [(f"d{d}" if d else None, f"t{d % 2}w{k}", 3 + (d * k) % 4) for d in range(30) for k in range(10) if (d + k) % 4]
    found = {}
    for r in topic_words(spark.createDataFrame(rows, "doc STRING, word STRING, cnt BIGINT"), "doc", 2, 20, 12, cell_edges=60).collect():
        found.setdefault(r["topic"], {})[r["word"]] = r["weight"]
    assert all(sum(words.values()) == pytest.approx(1) and len(words) == 20 for words in found.values())
    heavy = [{w[:2] for w in sorted(words, key=words.get)[-8:]} for words in found.values()]
    assert sorted(map(sorted, heavy)) == [["t0"], ["t1"]]
