"""Text-file sources: corpus lines and one-entry-per-line word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the UTF-8 text files at ``path``: ``value``.

    Only a line feed ends a line, so a stray carriage return inside a line never
    splits it; a carriage return right before the line feed belongs to the
    break and is dropped. Blank lines are kept as ''.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Distinct entries of a stop-list text file, untrimmed: ``word``."""
    return read_lines(spark, path).select(F.col("value").alias("word")).distinct()


def stopwords_from_table(entries: DataFrame, entry_col: str = "entry") -> DataFrame:
    """Distinct entries of a stop-list table, compared by exact code points: ``word``."""
    return entries.select(F.col(entry_col).alias("word")).where(F.col("word").isNotNull()).distinct()
