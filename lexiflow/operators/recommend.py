"""Recommendations from similar keys: a sparse matrix product, masked and ranked in blocks.

Keys (such as stations) weigh items (such as messages). The similarity of two keys is the
cosine of their weights, and an item's score for a key is the sum of its weights at
all keys, each times that key's similarity. Written as matrices this is ``(U Uᵀ) W``, with ``U`` the
rows of ``W`` scaled to length 1. Both products run in cells of bounded size: a cell
takes one block of keys and one part of the items, so a popular item or a busy key is never in one task whole.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .ranking import global_positions, top_n_per_group
from .sidedata import broadcast_if_small

# Most numbers in a dense matrix of one task, 8 bytes each.
_CELLS = 8_000_000


def _numbers(n: int) -> Column:
    """One row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))


def _dense(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    out = np.zeros(shape)
    out[rows, columns] = values
    return out


def _block_products(cell: pd.DataFrame) -> pd.DataFrame:
    """Products of the scaled rows of two blocks over the items of one cell: a, b, sim."""
    left = cell[cell["block"] == cell["row"].iloc[0]]
    right = cell[cell["block"] == cell["col"].iloc[0]]
    a, b = np.unique(left["no"]), np.unique(right["no"])
    out = np.zeros((len(a), len(b)))
    items = np.intersect1d(left["item_no"], right["item_no"])
    step = max(1, _CELLS // (len(a) + len(b) + 1))
    for at in range(0, len(items), step):
        some = items[at: at + step]
        parts = []
        for side, keys in ((left, a), (right, b)):
            own = side[side["item_no"].isin(some)]
            parts.append(_dense(np.searchsorted(keys, own["no"]), np.searchsorted(some, own["item_no"]), own["unit"],
                                (len(keys), len(some))))
        out += parts[0] @ parts[1].T
    i, j = np.nonzero(out)
    return pd.DataFrame({"a": a[i], "b": b[j], "sim": out[i, j]})


def _rounded(scores: np.ndarray, places: int) -> np.ndarray:
    """Half-up rounding; numbers too large to have that many places stay."""
    scale = 10.0 ** places
    return np.where(np.abs(scores) < 2.0 ** 52 / scale, np.floor(scores * scale + 0.5) / scale, scores)


def _best_items(n: int, places: int):
    def best(sims: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        """Each key's ``n`` best items among those of one cell that it lacks: no, item, score."""
        found = []
        if len(sims) and len(weights):
            keys, others = np.unique(sims["a"]), np.unique(weights["no"])
            sims = sims[sims["b"].isin(others)]
            near = _dense(np.searchsorted(keys, sims["a"]), np.searchsorted(others, sims["b"]), sims["sim"],
                          (len(keys), len(others)))
            weights = weights.sort_values("item")
            codes, items = pd.factorize(weights["item"])
            step = max(1, _CELLS // (len(keys) + len(others)))
            for at in range(0, len(items), step):
                part = (codes >= at) & (codes < at + step)
                own, columns = weights[part], codes[part] - at
                wide = min(step, len(items) - at)
                scores = _rounded(near @ _dense(np.searchsorted(others, own["no"]), columns, own["weight"], (len(others), wide)), places)
                mine = own["no"].isin(keys).to_numpy()
                scores[np.searchsorted(keys, own["no"][mine]), columns[mine]] = 0
                # Columns are in item order, so a stable sort settles ties by the item.
                order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                top = np.take_along_axis(scores, order, axis=1)
                i, j = np.nonzero(top > 0)
                found.append(pd.DataFrame({"no": keys[i], "item": items[at + order[i, j]], "score": top[i, j]}))
        return pd.concat(found) if found else pd.DataFrame({"no": [], "item": [], "score": []})

    return best


def recommended_items(weights: DataFrame, key: str, item: str, weight: str, n: int = 5, places: int = 6,
                      cell_rows: int = 500_000, block_keys: int = 1000) -> DataFrame:
    """For each key the ``n`` best-scored items that it has no row for: key, rank, item, score.

    ``weights`` has one row per key and item. Scores are rounded half-up to
    ``places`` decimal places; only those above 0 count, and ties go to the smaller item.
    Keys whose weights are all 0 are similar to none. ``cell_rows`` and
    ``block_keys`` bound what one task works on.
    """
    named = checkpointed(weights.select(F.col(key).alias("key"), F.col(item).alias("item"),
                                        F.col(weight).cast("double").alias("weight")))
    norms = named.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"), F.count("*").alias("n"))
    keys = checkpointed(global_positions(norms, [F.col("key")], "no"))
    total, rows = keys.agg(F.count("*"), F.sum("n")).first()
    parts = max(1, math.ceil((rows or 0) / cell_rows))
    table = checkpointed(
        named.join(broadcast_if_small(keys.select("key", "no", "norm")), "key")
        .select("no", "item", "weight", F.when(F.col("norm") > 0, F.col("weight") / F.col("norm")).otherwise(0.0).alias("unit"),
                F.xxhash64("item").alias("item_no"), F.pmod(F.xxhash64("item"), F.lit(parts)).alias("part")))

    blocks = max(1, math.ceil(total / block_keys))
    placed = table.withColumn("block", F.col("no") % blocks)
    routed = (placed.select("no", "item_no", "unit", "part", "block", _numbers(blocks).alias("o"))
              .select("no", "item_no", "unit", "part", "block", F.least("block", "o").alias("row"), F.greatest("block", "o").alias("col")))
    products = (routed.groupBy("row", "col", "part").applyInPandas(_block_products, "a BIGINT, b BIGINT, sim DOUBLE")
                .groupBy("a", "b").agg(F.sum("sim").alias("sim")))
    # Two different blocks met once; their products hold for both directions.
    turned = products.where(F.col("a") % blocks != F.col("b") % blocks).select(F.col("b").alias("a"), F.col("a").alias("b"), "sim")
    sims = checkpointed(products.unionByName(turned))

    groups = max(1, math.ceil(total * min(total, cell_rows) / _CELLS))
    spread_sims = sims.select("a", "b", "sim", (F.col("a") % groups).alias("g"),
                              _numbers(parts).alias("part"))
    spread_rows = table.select("no", "item", "weight", "part",
                               _numbers(groups).alias("g"))
    best = (spread_sims.groupBy("g", "part").cogroup(spread_rows.groupBy("g", "part"))
            .applyInPandas(_best_items(n, places), "no BIGINT, item STRING, score DOUBLE"))
    ranked = top_n_per_group(best, ["no"], [F.col("score").desc(), F.col("item").asc()], n)
    return (ranked.join(broadcast_if_small(keys.select("key", "no")), "no")
            .select(F.col("key").alias(key), "rank", F.col("item").alias(item), "score"))
