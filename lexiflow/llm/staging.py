"""Intermediate tables in the shared checkpoint folder, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.session import work_dir

# Largest table, in rows, that these operators ship whole to every task.
SMALL_ROWS = 200_000


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table below ``spark.checkpoint.dir`` and return it read back.

    This cuts the lineage: later stages reread the files, which survive lost
    executors, and the planner knows the table's size. The files stay until
    the folder is cleaned, as the result may be read at any later time.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a staged table for broadcast when it has at most ``rows`` rows; else let the planner shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label linked nodes with the smallest node they reach: node, component.

    ``links`` has two long columns ``a`` and ``b``. Large-star and small-star
    steps alternate until the edges stop changing: the first links every larger
    neighbour of a node to the smallest one, the second does so for the
    smaller neighbours. The edges never outnumber the links, each round is one
    shuffled aggregate and join per step, and no neighbourhood is gathered in
    one row. Rows with nulls and self-links are ignored. Raises if
    ``max_rounds`` do not suffice (the rounds needed grow with the logarithm of
    the longest chain).
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        edges = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(lowest, "a")
        edges = staged(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now
    raise RuntimeError(f"components still change after {max_rounds} rounds")
