"""Text sinks: ranked weight lines, formatted rows and JSON exports.

Every writer replaces earlier output at its target (Spark's overwrite mode);
the output only becomes visible when the write job commits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.layouts import PAIR, render
from ..operators.ranking import by_count, global_positions


def write_lines(df: DataFrame, line: Column, target: str) -> None:
    """Write one text line per row of ``df``, rendered by ``line``, replacing ``target``."""
    df.select(line.alias("value")).write.mode("overwrite").text(target)


def write_weights(weights: DataFrame, target: str, word: str = "word", cnt: str = "cnt") -> None:
    """Write ``(word,count)`` lines in rank order, replacing earlier output.

    The range-partitioned sort names part files in rank order, so reading the
    files in name order and each file in line order gives the ranking back.
    """
    (weights.orderBy(*by_count(cnt, word))
     .select(render(PAIR, word, cnt).alias("value"))
     .write.mode("overwrite").text(target))


def export_json(df: DataFrame, target: str) -> None:
    """Write each row as one JSON object per line, replacing ``target``; null fields are left out."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode("overwrite").text(target)


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files at ``path`` with ``pos``: files in name order, lines in file order."""
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.regexp_replace("value", "\r\\z", "").alias("line"),
                   F.col("_metadata.file_name").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    ordered = global_positions(raw, [F.col("_file"), F.col("_block"), F.col("_seq")])
    return ordered.select(F.col("pos").cast("int").alias("pos"), "line")


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(word,count)`` lines back: ``pos``, ``word``, ``cnt``.

    Nothing is escaped on write, so a line is split at its last comma.
    """
    lines = read_ordered_lines(spark, path)
    pattern = r"^\((.*),([+-]?[0-9]+)\)\z"
    return lines.select("pos", F.regexp_extract("line", pattern, 1).alias("word"),
                        F.regexp_extract("line", pattern, 2).cast("bigint").alias("cnt"))

