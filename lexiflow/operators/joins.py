"""Keyed tables derived from numbers and their equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import char_from_code


def square_of(n) -> F.Column:
    return n.cast("bigint") * n.cast("bigint")


def derive_keyed(numbers: DataFrame, n_col: str = "n", keep=("num_id",)) -> DataFrame:
    """``keep`` columns, key = n, square = n*n (BIGINT), letter = character of code 64 + n*n."""
    n = F.col(n_col)
    return numbers.select(*keep, n.cast("bigint").alias("key"), square_of(n).alias("square"),
                          char_from_code(F.lit(64) + square_of(n)).alias("letter"))


def keyed_join(left: DataFrame, right: DataFrame, key: str = "key") -> DataFrame:
    """Inner equi-join on ``key``: repeated keys multiply, null and one-sided keys drop.

    Planned by Spark (broadcast when a side is small by its statistics,
    otherwise a shuffled join); adaptive execution splits a hot key's
    partitions.
    """
    return left.join(right, on=key, how="inner")
