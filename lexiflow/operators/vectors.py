"""Bag-of-words vectors for MLlib models, and nearest neighbours of dense vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .ranking import global_positions
from .sidedata import bounded_rows


@F.udf(VectorUDT())
def _sparse(size, entries):
    pairs = sorted((int(e["id"]), float(e["cnt"])) for e in entries)
    return SparseVector(int(size), [i for i, _ in pairs], [v for _, v in pairs])


def vocabulary(counts: DataFrame, word: str = "word") -> DataFrame:
    """Distinct words with dense ids 0..V-1 in word order: word, id."""
    words = counts.select(word).distinct()
    return global_positions(words, [F.col(word).asc()], "id").select(word, (F.col("id") - 1).alias("id"))


def count_vectors(counts: DataFrame, doc: str, vocab: DataFrame, word: str = "word", cnt: str = "cnt") -> DataFrame:
    """One sparse count vector per document from (doc, word, cnt) rows: doc, features.

    A document's row holds one entry per distinct word it contains, so its size
    is bounded by the vocabulary, not by the document's length.
    """
    size = vocab.count()
    entries = counts.join(vocab, word).groupBy(doc).agg(
        F.collect_list(F.struct(F.col("id"), F.col(cnt).alias("cnt"))).alias("_e"))
    return entries.select(doc, _sparse(F.lit(size), F.col("_e")).alias("features"))


def context_vectors(pairs: DataFrame, size: int = 256) -> DataFrame:
    """One vector per word from the words found near it: word, vector ARRAY<DOUBLE>.

    ``pairs`` has one row per unordered pair of words, ``word_a``, ``word_b``,
    ``cnt``. A neighbour weighs its positive pointwise mutual information with
    the word and is added, with a random sign, to one of ``size`` places that its
    hash picks, so words with the same neighbours get close vectors. All
    steps are joins and sums; words without a telling neighbour have no row.
    """
    near = (pairs.select(F.col("word_a").alias("word"), F.col("word_b").alias("other"), "cnt")
            .unionByName(pairs.select(F.col("word_b").alias("word"), F.col("word_a").alias("other"), "cnt")))
    totals = checkpointed(near.groupBy("word").agg(F.sum("cnt").alias("n")))
    everything = float(totals.agg(F.sum("n")).first()[0] or 1)
    weighed = (near.join(totals.withColumnRenamed("n", "n_word"), "word")
               .join(totals.select(F.col("word").alias("other"), F.col("n").alias("n_other")), "other")
               .withColumn("weight", F.log(F.col("cnt") * F.lit(everything) / F.col("n_word") / F.col("n_other")))
               .where("weight > 0"))
    code = F.xxhash64("other")
    placed = weighed.select("word", F.pmod(code, F.lit(size)).cast("int").alias("place"),
                            F.when(F.shiftright(code, 40).bitwiseAND(1) == 1, F.col("weight"))
                            .otherwise(-F.col("weight")).alias("weight"))
    sums = placed.groupBy("word", "place").agg(F.sum("weight").alias("weight"))
    maps = sums.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("place", "weight"))).alias("m"))
    return maps.select("word", F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(
        F.try_element_at("m", i), F.lit(0.0))).alias("vector"))


def nearest_neighbours(items: DataFrame, queries: DataFrame, k: int = 10, max_queries: int = 10_000,
                       key: str = "word", vector: str = "vector") -> DataFrame:
    """For each query key, the ``k`` items of highest cosine: query, neighbour, rank, cosine.

    The query vectors are collected behind a row limit and shipped to every
    task; each partition of items is scored against all queries in one matrix
    product and keeps its local top ``k`` per query, so the final per-query
    ranking sees at most ``k`` rows per partition.
    """
    import numpy as np
    import pandas as pd

    rows = bounded_rows(queries.join(items, key).select(key, vector), max_queries)
    if rows is None:
        raise ValueError(f"more than {max_queries} query vectors")
    names = [r[key] for r in rows]
    if not names:
        return items.sparkSession.createDataFrame([], "query STRING, neighbour STRING, rank INT, cosine DOUBLE")
    mat = np.array([list(r[vector]) for r in rows], dtype=float)
    mat = mat / np.maximum(np.linalg.norm(mat, axis=1, keepdims=True), 1e-300)

    def score(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            vecs = np.stack(pdf[vector].to_numpy()).astype(float)
            norms = np.linalg.norm(vecs, axis=1)
            sims = (mat @ vecs.T) / np.maximum(norms, 1e-300)
            out = []
            cand = pdf[key].to_numpy()
            for qi, q in enumerate(names):
                s = np.where(cand == q, -np.inf, sims[qi])
                top = np.argsort(-s, kind="stable")[:k]
                top = top[np.isfinite(s[top])]
                out.append(pd.DataFrame({"query": q, "neighbour": cand[top], "cosine": s[top]}))
            yield pd.concat(out, ignore_index=True)

    scored = items.select(key, vector).mapInPandas(score, "query STRING, neighbour STRING, cosine DOUBLE")
    w = Window.partitionBy("query").orderBy(F.col("cosine").desc(), F.col("neighbour").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def cluster_by_profile(counts: DataFrame, key: str, clusters: int, seed: int = 7,
                       word: str = "word", cnt: str = "cnt") -> DataFrame:
    """Cluster keys by their word-count profiles: key, cluster INT.

    Profiles are TF-IDF vectors, L2-normalised (cosine geometry), clustered
    with MLlib k-means; ``clusters`` is capped by the number of keys.
    """
    vocab = checkpointed(vocabulary(counts, word))
    docs = count_vectors(counts, key, vocab, word, cnt)
    weighted = IDF(inputCol="features", outputCol="tfidf").fit(docs).transform(docs)
    normed = checkpointed(Normalizer(inputCol="tfidf", outputCol="profile").transform(weighted))
    k = max(1, min(clusters, normed.count()))
    model = KMeans(k=k, seed=seed, featuresCol="profile", predictionCol="cluster").fit(normed)
    return model.transform(normed).select(key, F.col("cluster").cast("int"))
