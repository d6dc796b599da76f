"""Small saved summaries of each day's terms, from which any range of days is answered.

A day's summary holds its exact total and the exact counts of its heavy words only. A
word that is left out of a day has at most one part in ``capacity`` of that
day's occurrences, so that over any range an estimate is at most that part too low, and never
too high. A summary has fewer than ``capacity`` words, whatever the day's vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import utc_day
from ..operators import terms
from ..session import work_dir
from . import inputs

CAPACITY = 5000


def summarise_days(counts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per day from its word counts (day, word, cnt): day, total, words ARRAY<STRUCT<word, cnt>>."""
    totals = counts.groupBy("day").agg(F.sum("cnt").alias("total"))
    heavy = F.when(F.col("cnt") * capacity > F.col("total"), F.struct("word", "cnt"))
    return (counts.join(totals, "day").groupBy("day", "total").agg(F.collect_list(heavy).alias("words")))


def heavy_terms(summaries: DataFrame, ranges: DataFrame, share: float = 0.001, capacity: int = CAPACITY) -> DataFrame:
    """The words that dominate each range of days: first_day, last_day, word, cnt, total.

    ``ranges`` has ``first_day`` and ``last_day``, both included. ``total`` is exact; ``cnt`` is
    low by at most ``total / capacity``. Every word with at least ``share`` of the total
    is there, and none with less than ``share`` minus that error twice.
    """
    bounds = ["first_day", "last_day"]
    days = ranges.distinct().select(*bounds, F.explode(F.sequence("first_day", "last_day")).alias("day"))
    held = days.join(summaries, "day")
    totals = held.groupBy(*bounds).agg(F.sum("total").alias("total"))
    counts = held.select(*bounds, F.inline("words")).groupBy(*bounds, "word").agg(F.sum("cnt").alias("cnt"))
    return (counts.join(totals, bounds).where(F.col("cnt") >= (share - 1 / capacity) * F.col("total"))
            .select(*bounds, "word", "cnt", "total"))


def save_daily_summaries(spark: SparkSession, base: str, target: str) -> None:
    """Summarise the cloud terms of every UTC day of writing and save the summaries in ``target``."""
    dated = inputs.corpus(spark, base).withColumn("day", utc_day(F.col("written_at"))).where("day IS NOT NULL")
    rows = terms.cloud_term_rows(dated, inputs.stop_list(spark, base), inputs.lexicon(spark, base), keep=("day",))
    counts = rows.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt"))
    summarise_days(counts).write.mode("overwrite").parquet(target)


def range_heavy_terms(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The words with a thousandth of all cloud terms or more in every calendar month and every week from Monday:
    first_day, last_day, word, cnt, total. Answered from the saved summaries alone."""
    target = out_dir or work_dir(spark, "daily_summaries")
    save_daily_summaries(spark, base, target)
    summaries = spark.read.parquet(target)
    month, week = (F.trunc("day", unit) for unit in ("month", "week"))
    ranges = summaries.select(month.alias("first_day"), F.last_day("day").alias("last_day")).unionByName(
        summaries.select(week.alias("first_day"), F.date_add(week, 6).alias("last_day")))
    return heavy_terms(summaries, ranges)
