"""Approximate and sampled queries against exact answers and their stated tolerances."""

import bisect
import math
from collections import Counter

from pyspark.sql import functions as F

from lexiflow.operators import terms
from lexiflow.plans import corpus, inputs, stations


def test_line_length_quantiles_within_one_percent_of_rank(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/title_lines.parquet").select("channel", F.length("text").alias("n")).collect()
    groups = {}
    for r in lines:
        groups.setdefault(r["channel"], []).append(r["n"])
    for row in corpus.approx_line_length_quantiles(spark, sf001).collect():
        values = sorted(groups[row["channel"]])
        size = len(values)
        assert row["lines"] == size
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = bisect.bisect_left(values, row[col]), bisect.bisect_right(values, row[col])
            target = q * size
            assert lo - 0.01 * size <= target <= hi + 0.01 * size, (row["channel"], col)


def test_vocabulary_estimates_within_five_percent(spark, sf001):
    got = corpus.approx_vocabulary_size(spark, sf001).first()
    cloud = corpus._cloud_rows(spark, sf001, keep=()).select("word").distinct().count()
    texts = spark.read.parquet(f"{sf001}/title_lines.parquet").select("text").distinct().count()
    assert abs(got["distinct_terms"] - cloud) <= 0.05 * cloud
    assert abs(got["distinct_lines"] - texts) <= 0.05 * texts


def test_heavy_terms_thresholds(spark, sf001):
    counts = Counter({r["word"]: r["cnt"] for r in terms.word_count(corpus._cloud_rows(spark, sf001, keep=())).collect()})
    total = sum(counts.values())
    got = {r["word"]: r["cnt"] for r in corpus.approx_heavy_terms(spark, sf001).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0005 * total for w in got)
    assert all(abs(c - counts[w]) <= 0.01 * counts[w] for w, c in got.items())


def test_sample_is_reproducible_and_sized(spark, sf001):
    n = spark.read.parquet(f"{sf001}/title_lines.parquet").count()
    first = corpus.sample_lines(spark, sf001)
    ids = sorted(r["line_id"] for r in first.collect())
    again = sorted(r["line_id"] for r in corpus.sample_lines(spark, sf001).collect())
    assert ids == again and len(set(ids)) == len(ids)
    f = 0.01
    assert abs(len(ids) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    other = sorted(r["line_id"] for r in corpus.sample_lines(spark, sf001, seed=7).collect())
    assert other != ids
    assert first.columns == inputs.corpus(spark, sf001).columns


def test_distinct_messages_per_station(spark, sf001):
    recs = stations.unique_records(spark, sf001)
    exact = {r["station_id"]: (r["records"], r["m"]) for r in recs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("msg").alias("m")).collect()}
    got = {r["station_id"]: (r["records"], r["messages"])
           for r in stations.approx_distinct_messages_per_station(spark, sf001).collect()}
    assert set(got) == set(exact)
    for station, (records, messages) in got.items():
        assert records == exact[station][0]
        m = exact[station][1]
        assert messages == m if m < 100 else abs(messages - m) <= 0.05 * m
