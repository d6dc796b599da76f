"""Jobs over ``join_numbers`` and ``vector_pairs``: keyed tables, their join, cosine scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.layouts import JOINED, render
from ..functions.vectors import cosine
from ..operators.joins import derive_keyed as derive, keyed_join as join_on_key
from ..session import work_dir
from ..sources.tables import table

KEYED_JOIN_SQL = """
SELECT l.n::BIGINT AS key, l.num_id AS left_id, r.num_id AS right_id
FROM join_numbers l JOIN join_numbers r ON l.n = r.n
WHERE l.side = 'left' AND r.side = 'right'
"""

DERIVE_KEYED_SQL = """
SELECT num_id, n::BIGINT AS key, n::BIGINT * n::BIGINT AS square,
       CASE WHEN (64 + n::BIGINT * n::BIGINT) % 65536 BETWEEN 55296 AND 57343 THEN NULL
            ELSE chr(((64 + n::BIGINT * n::BIGINT) % 65536)::INTEGER) END AS letter
FROM join_numbers
"""

KEYED_JOIN_REPORT_SQL = """
SELECT l.n::BIGINT AS key, l.n::BIGINT * l.n::BIGINT AS square,
       CASE WHEN (64 + r.n::BIGINT * r.n::BIGINT) % 65536 BETWEEN 55296 AND 57343 THEN NULL
            ELSE chr(((64 + r.n::BIGINT * r.n::BIGINT) % 65536)::INTEGER) END AS letter
FROM join_numbers l JOIN join_numbers r ON l.n = r.n
WHERE l.side = 'left' AND r.side = 'right'
"""

COSINE_SIMILARITY_SQL = """
SELECT pair_id,
  CASE WHEN a IS NULL OR b IS NULL OR len(a) <> len(b) OR list_count(a) <> len(a) OR list_count(b) <> len(b)
            OR list_sum(list_transform(a, lambda x: x::DOUBLE * x)) = 0
            OR list_sum(list_transform(b, lambda x: x::DOUBLE * x)) = 0 OR len(a) = 0 THEN NULL
       ELSE round(list_sum(list_transform(list_zip(a, b), lambda p: p[1]::DOUBLE * p[2]))
                  / (sqrt(list_sum(list_transform(a, lambda x: x::DOUBLE * x)))
                     * sqrt(list_sum(list_transform(b, lambda x: x::DOUBLE * x)))), 10) END AS cosine
FROM vector_pairs
"""


def _numbers(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "join_numbers")


def derive_keyed(spark: SparkSession, base: str) -> DataFrame:
    """Every number with its square and letter: num_id, key, square, letter."""
    return derive(_numbers(spark, base))


def keyed_join(spark: SparkSession, base: str) -> DataFrame:
    """Left-side numbers joined to right-side numbers on value: key, left_id, right_id."""
    nums = _numbers(spark, base).where(F.col("n").isNotNull())
    left = nums.where(F.col("side") == "left").select(F.col("n").cast("bigint").alias("key"),
                                                      F.col("num_id").alias("left_id"))
    right = nums.where(F.col("side") == "right").select(F.col("n").cast("bigint").alias("key"),
                                                        F.col("num_id").alias("right_id"))
    return join_on_key(left, right)


def keyed_join_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Square table joined to letter table, written as ``<key,<square,letter>>`` lines.

    Returns the joined rows: key, square, letter. The text output replaces
    earlier output at ``out_dir``.
    """
    nums = _numbers(spark, base).where(F.col("n").isNotNull())
    squares = derive(nums.where(F.col("side") == "left"), keep=()).select("key", "square")
    letters = derive(nums.where(F.col("side") == "right"), keep=()).select("key", "letter")
    joined = join_on_key(squares, letters)
    target = out_dir or work_dir(spark, "keyed_join_report")
    joined.select(render(JOINED, "key", "square", "letter").alias("value")).write.mode("overwrite").text(target)
    return joined


def cosine_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Cosine of every integer vector pair, rounded to 10 places: pair_id, cosine."""
    pairs = table(spark, base, "vector_pairs")
    return pairs.select("pair_id", cosine(F.col("a"), F.col("b")).alias("cosine"))
