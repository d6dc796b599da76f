"""Rankings: global order, top-k, per-group top-n and gap-free global positions.

Ties are always settled by a second key (the word, ascending by code point,
which is Spark's binary string order), so every ranking is a total order and
results do not depend on partitioning.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed


def by_count(cnt: str = "cnt", word: str = "word") -> list[Column]:
    """Count descending, then word ascending."""
    return [F.col(cnt).desc(), F.col(word).asc()]


def sort_by_count(df: DataFrame, cnt: str = "cnt", word: str = "word") -> DataFrame:
    """Global sort, count descending then word (a range-partitioned sort)."""
    return df.orderBy(*by_count(cnt, word))


def top_k(df: DataFrame, k: int = 100, order: Sequence[Column] | None = None) -> DataFrame:
    """First ``k`` rows of a ranking; planned as a bounded top-k, no full sort."""
    return df.orderBy(*(order or by_count())).limit(k)


def with_rank_in_top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Top ``k`` rows with their 1-based place; the window sees at most ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Ranks 1..n within each group (INT, no gaps, ties settled by ``order``).

    The filter on ``row_number`` lets Spark insert a partial window-group
    limit before the shuffle, so a hot group sends at most ``n`` rows per map
    partition to its final task instead of all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Attach a gap-free 1-based position in ``order`` to every row, at any size.

    A single-partition window would pull the whole table into one task.
    Instead the table is range-partitioned and sorted once and checkpointed,
    then each partition's row count gives its offset (one small row per
    partition), and a row's position is its partition offset plus its index
    inside the partition.
    """
    sorted_df = (df.orderBy(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id()))
    sorted_df = checkpointed(sorted_df)
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    positioned = sorted_df.join(F.broadcast(offsets.select("_part", "_off", "_first")), "_part")
    return (positioned.withColumn(name, F.col("_off") + (F.col("_mono") - F.col("_first")) + 1)
            .drop("_part", "_mono", "_off", "_first"))
