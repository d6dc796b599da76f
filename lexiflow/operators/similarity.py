"""Cosine similarity between sparse vectors, computed block by block.

Vectors are rows ``(key, feature, weight)``. A self-join on the feature would
emit every pair of keys sharing a feature, so one common feature held by n
keys makes n² rows in one task. Instead keys are hashed into ``NB`` blocks
sized from the key count, each block's rows are sent to the ``NB`` block pairs
it takes part in, and one task per block pair multiplies the two blocks'
vectors: pair by pair for features that few keys have, else as dense matrices
(in column chunks, so memory stays at block size × chunk size). Keys and
features are numbered first, and a vector travels as two arrays of numbers, so
that a task never holds their names. Only the scored pairs leave the
task, optionally cut to each key's top ``n`` before any further shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .vectors import vocabulary

PAIR_SCHEMA = "a BIGINT, b BIGINT, cosine DOUBLE"


def _block_scorer(top_n: int | None, upper_only: bool, chunk: int = 2048, max_pairs: int = 1_000_000):
    """Pandas function scoring one block pair; self-contained so workers need no package import."""
    import numpy as np
    import pandas as pd

    def entries(part):
        """Rows of a block by feature, with the places of their keys, and the keys."""
        part = part.sort_values("k")
        keys = part["k"].to_numpy()
        f, w = np.concatenate(part["f"].to_numpy()), np.concatenate(part["w"].to_numpy())
        at = np.repeat(np.arange(len(keys)), part["f"].map(len))
        order = np.argsort(f, kind="stable")
        f, at, w = f[order], at[order], w[order]
        features, starts, sizes = np.unique(f, return_index=True, return_counts=True)
        return keys, np.sqrt(np.bincount(at, w * w, len(keys))), at, w, features, starts, sizes

    def rows_of(starts, sizes):
        """Places of the rows of the given features, and for each the number of its feature."""
        number = np.repeat(np.arange(len(sizes)), sizes)
        return np.arange(len(number)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[number], number

    def products(left, right):
        ka, _, at_a, w_a, f_a, start_a, size_a = left
        kb, _, at_b, w_b, f_b, start_b, size_b = right
        dots = np.zeros((len(ka), len(kb)))
        _, ia, ib = np.intersect1d(f_a, f_b, assume_unique=True, return_indices=True)
        pairs = size_a[ia] * size_b[ib]
        # A feature that few keys have costs less pair by pair than as a column of a dense matrix.
        rare = pairs * 100 < dots.size
        cuts = np.flatnonzero(np.diff(np.cumsum(pairs[rare]) // max_pairs)) + 1
        for some in np.split(np.flatnonzero(rare), cuts):
            rows, number = rows_of(start_a[ia[some]], size_a[ia[some]])
            partner, row = rows_of(start_b[ib[some]][number], size_b[ib[some]][number])
            rows = rows[row]
            np.add.at(dots.reshape(-1), at_a[rows] * len(kb) + at_b[partner], w_a[rows] * w_b[partner])
        common = np.flatnonzero(~rare)
        for first in range(0, len(common), chunk):
            some = common[first:first + chunk]
            mats = []
            for keys, at, w, starts, sizes in ((ka, at_a, w_a, start_a[ia[some]], size_a[ia[some]]),
                                               (kb, at_b, w_b, start_b[ib[some]], size_b[ib[some]])):
                rows, number = rows_of(starts, sizes)
                mats.append(np.zeros((len(keys), len(some))))
                mats[-1][at[rows], number] = w[rows]
            dots += mats[0] @ mats[1].T
        return dots

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["_bi"].iloc[0]), int(pdf["_bj"].iloc[0])
        parts = [pdf[pdf["_blk"] == block] for block in (bi, bj)]
        if parts[0].empty or parts[1].empty:
            return pd.DataFrame({"a": [], "b": [], "cosine": []})
        left = entries(parts[0])
        right = left if bi == bj else entries(parts[1])
        dots = products(left, right)
        ka, kb = left[0], right[0]
        dots /= np.outer(np.maximum(left[1], 1e-300), np.maximum(right[1], 1e-300))
        out = [(ka[:0], kb[:0], dots[:0, 0])]
        # Within one block the matrix holds both directions of each pair;
        # across two blocks it holds each unordered pair once.
        sides = [(ka, kb, dots)] if upper_only or bi == bj else [(ka, kb, dots), (kb, ka, dots.T)]
        for keys, others, cosines in sides:
            for key, row in zip(keys, cosines):
                keep = np.flatnonzero((row > 0) & ((others > key) if upper_only and bi == bj else (others != key)))
                if top_n is not None:
                    keep = keep[np.lexsort((others[keep], -row[keep]))[:top_n]]
                out.append((np.full(len(keep), key), others[keep], row[keep]))
        a, b, cosine = (np.concatenate(column) for column in zip(*out))
        if upper_only:
            a, b = np.minimum(a, b), np.maximum(a, b)
        return pd.DataFrame({"a": a, "b": b, "cosine": cosine})

    return score


def block_cosine(vectors: DataFrame, key: str, feature: str, weight: str,
                 top_n: int | None = None, upper_only: bool = False,
                 max_block_keys: int = 2000, max_block_rows: int = 2_000_000) -> DataFrame:
    """Cosine of every pair of keys sharing a feature: key_a, key_b, cosine (DOUBLE).

    ``upper_only`` returns each unordered pair once with key_a < key_b;
    otherwise both directions. With ``top_n``, only each key_a's ``top_n``
    partners by cosine descending, then key_b ascending, plus ``rank`` INT.
    The block count keeps a block within ``max_block_keys`` keys (the task's
    score matrix) and ``max_block_rows`` vector entries (the task's input).
    """
    entries = checkpointed(vectors.select(F.col(key).cast("string").alias("k"), F.col(feature).cast("string").alias("f"),
                                          F.col(weight).cast("double").alias("w")))
    # Numbers in the order of the names, so that ties are settled alike.
    names, features = checkpointed(vocabulary(entries, "k")), vocabulary(entries, "f")
    numbered = (entries.join(features.withColumnRenamed("id", "_f"), "f").join(names.withColumnRenamed("id", "_k"), "k")
                .groupBy(F.col("_k").alias("k")).agg(F.collect_list(F.struct(F.col("_f").alias("f"), "w")).alias("e")))
    # Read twice, for the sizes and for the products.
    rows = checkpointed(numbered.select("k", F.col("e.f").alias("f"), F.col("e.w").alias("w")))
    sizes = rows.agg(F.count(F.lit(1)).alias("keys"), F.sum(F.size("f")).alias("rows")).first()
    blocks = max(1, math.ceil((sizes["keys"] or 0) / max_block_keys), math.ceil((sizes["rows"] or 0) / max_block_rows))
    tagged = rows.withColumn("_blk", F.pmod(F.xxhash64("k"), F.lit(blocks)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_o")
    routed = (tagged.select("*", other)
              .select("k", "f", "w", "_blk", F.least("_blk", "_o").alias("_bi"), F.greatest("_blk", "_o").alias("_bj")))
    scored = routed.groupBy("_bi", "_bj").applyInPandas(_block_scorer(top_n, upper_only), PAIR_SCHEMA)
    columns = ["key_a", "key_b", "cosine"]
    if top_n is not None:
        w = Window.partitionBy("a").orderBy(F.col("cosine").desc(), F.col("b").asc())
        scored = (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
                  .withColumn("rank", F.col("rank").cast("int")))
        columns.append("rank")
    return (scored.join(names.select(F.col("id").alias("a"), F.col("k").alias("key_a")), "a")
            .join(names.select(F.col("id").alias("b"), F.col("k").alias("key_b")), "b").select(*columns))
