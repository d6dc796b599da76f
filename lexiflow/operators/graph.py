"""Graph centrality (TextRank) over a weighted undirected word graph.

Scores solve S(v) = (1 - d) + d * sum over neighbours u of S(u) w(u,v) / W(u),
with W(u) the total edge weight of u, by power iteration written as joins and
aggregates: the transition table is built and checkpointed once, and each step
is one join with the current scores and one sum per target node. Scores are
checkpointed every few steps, which cuts the lineage and gives a checked point
to compare against; iteration stops when no score moved by more than ``tol``
(relative) over those steps. Scores join the transitions by a shuffle, so a
check's steps run as stages of one job and no score table passes through
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def textrank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 2e-5,
             steps_per_check: int = 5, max_checks: int = 200) -> DataFrame:
    """Scores of every node: ``node``, ``score`` DOUBLE.

    ``nodes`` has a column ``node``; ``edges`` has ``a``, ``b``, ``w`` with one
    row per unordered pair of different nodes. A node without edges scores
    ``1 - damping``. Raises if the scores still move after ``max_checks`` checks.
    """
    base = 1.0 - damping
    edges = checkpointed(edges)
    directed = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("w").cast("double").alias("w"))
                .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst"),
                                          F.col("w").cast("double").alias("w"))))
    totals = checkpointed(directed.groupBy("src").agg(F.sum("w").alias("total")))
    transitions = checkpointed(directed.join(totals, "src").select("src", "dst", (F.col("w") / F.col("total")).alias("p")))
    scores = totals.select(F.col("src").alias("node"), F.lit(1.0).alias("score"))
    for _ in range(max_checks):
        previous = scores
        for _ in range(steps_per_check):
            contrib = (transitions.join(scores.withColumnRenamed("node", "src"), "src")
                       .groupBy("dst").agg(F.sum(F.col("p") * F.col("score")).alias("c")))
            scores = contrib.select(F.col("dst").alias("node"), (F.lit(base) + F.lit(damping) * F.col("c")).alias("score"))
        scores = checkpointed(scores)
        moved = (scores.join(previous.withColumnRenamed("score", "old"), "node")
                 .agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0])
        if moved is None or moved < tol:
            break
    else:
        raise RuntimeError(f"scores still move by {moved} after {max_checks * steps_per_check} steps")
    isolated = nodes.select("node").join(scores, "node", "left_anti").withColumn("score", F.lit(base))
    return scores.unionByName(isolated)
