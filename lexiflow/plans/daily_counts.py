"""A saved table of daily cloud-term counts, brought up to date by counting new lines only.

The table lives in a state folder. Each run that finds new lines writes new versions of the
days they belong to, and a ledger of the lines it counted. One last small file
commits the run; what a stopped run left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeparts import utc_day
from ..operators import terms
from ..operators.lexicon import Lexicon
from ..operators.stoplist import StopList
from ..session import checkpointed
from . import inputs

_RUNS = "run BIGINT, attempt STRING, days ARRAY<DATE>, slices MAP<DATE, BIGINT>"
_COUNTS = "day DATE, word STRING, cnt BIGINT, attempt STRING"
_LEDGER = "slice DATE, line_id BIGINT, mark BIGINT, copies BIGINT, attempt STRING"


def _committed(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/runs"
    spark.createDataFrame([], _RUNS).write.mode("ignore").parquet(path)
    return spark.read.schema(_RUNS).parquet(path)


def _saved(spark: SparkSession, state_dir: str, name: str, attempts: list[str], schema: str) -> DataFrame:
    if not attempts:
        return spark.createDataFrame([], schema)
    folder = f"{state_dir}/{name}"
    return (spark.read.schema(schema).option("basePath", folder)
            .parquet(*(f"{folder}/attempt={a}" for a in attempts)))


def _current(spark: SparkSession, state_dir: str, runs: DataFrame) -> DataFrame:
    """The latest version of every day: day, word, cnt."""
    latest = (runs.select(F.explode("days").alias("day"), "run", "attempt")
              .groupBy("day").agg(F.max_by("attempt", "run").alias("attempt"))).collect()
    live = spark.createDataFrame([tuple(r) for r in latest], "day DATE, attempt STRING")
    counts = _saved(spark, state_dir, "counts", sorted({r["attempt"] for r in latest}), _COUNTS)
    return counts.join(F.broadcast(live), ["day", "attempt"], "left_semi").select("day", "word", "cnt")


def uncounted(lines: DataFrame, slices: dict, ledger: DataFrame) -> DataFrame:
    """The rows of ``lines`` that the ledger lacks. Repeated rows count one by one.

    ``lines`` carry ``slice``, the day they arrived, and ``mark``, a hash of their
    content. Only days of arrival that were counted in part are compared with the ledger.
    """
    if not slices:
        return lines
    known = F.col("slice").isin(list(slices))
    copies = Window.partitionBy("slice", "line_id", "mark").orderBy("mark")
    seen = ledger.where(known).groupBy("slice", "line_id", "mark").agg(F.sum("copies").alias("seen"))
    keys = [F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("slice", "line_id", "mark")]
    partly = (lines.where(known).withColumn("copy", F.row_number().over(copies)).alias("l")
              .join(seen.alias("s"), keys, "left").where("seen IS NULL OR copy > seen").select("l.*").drop("copy"))
    return lines.where(~known).unionByName(partly)


def update_daily_counts(lines: DataFrame, stop: StopList, lexicon: Lexicon, state_dir: str) -> int:
    """Count the lines that no earlier run counted and merge them into the saved table; returns how many they were.

    ``lines`` is the corpus as it stands, to which lines are only ever added.
    Days are UTC dates of writing; lines without one are entered in the ledger alone. Late lines go to
    their own day. Runs must not overlap. A run that is repeated, or started again
    after a stop at any point, counts each line once.
    """
    spark = lines.sparkSession
    runs = checkpointed(_committed(spark, state_dir))
    attempts = [r["attempt"] for r in runs.select("attempt").collect()]
    counted = {r["slice"]: r["n"] for r in runs.select(F.explode("slices").alias("slice", "n"))
               .groupBy("slice").agg(F.sum("n").alias("n")).collect()}
    arrived = lines.withColumn("slice", F.coalesce(utc_day(F.col("ingested_at")), F.lit("1970-01-01").cast("date")))
    sizes = {r["slice"]: r["n"] for r in arrived.groupBy("slice").agg(F.count(F.lit(1)).alias("n")).collect()}
    grown = {day: n - counted.get(day, 0) for day, n in sizes.items() if n != counted.get(day, 0)}
    if not grown:
        return 0
    # By this wider range of time, a scan skips the files of other days, which it can't by a computed day.
    around = F.col("ingested_at").between(F.date_sub(F.lit(min(grown)), 1), F.date_add(F.lit(max(grown)), 2))
    marked = (arrived.where(F.col("ingested_at").isNull() | around).where(F.col("slice").isin(list(grown)))
              .withColumn("mark", F.xxhash64(F.unix_micros("written_at"), "text")))
    # Saved for both uses, the ledger and the counts, so that finding the new lines reads the corpus once.
    fresh = checkpointed(uncounted(marked, {day for day in grown if day in counted}, _saved(spark, state_dir, "ledger", attempts, _LEDGER))
                         .select("slice", "line_id", "mark", "text", utc_day(F.col("written_at")).alias("day")))
    attempt = uuid.uuid4().hex
    (fresh.groupBy("slice", "line_id", "mark").agg(F.count(F.lit(1)).alias("copies"))
     .sortWithinPartitions("slice").write.parquet(f"{state_dir}/ledger/attempt={attempt}"))

    added = checkpointed(terms.cloud_term_rows(fresh.where("day IS NOT NULL"), stop, lexicon, keep=("day",))
                         .groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt")))
    days = [r["day"] for r in added.select("day").distinct().collect()]
    before = _current(spark, state_dir, runs).where(F.col("day").isin(days))
    (before.unionByName(added).groupBy("day", "word").agg(F.sum("cnt").alias("cnt"))
     .sortWithinPartitions("day").write.parquet(f"{state_dir}/counts/attempt={attempt}"))
    (spark.createDataFrame([(len(attempts), attempt, days, grown)], _RUNS).coalesce(1)
     .write.mode("append").parquet(f"{state_dir}/runs"))
    return sum(grown.values())


def read_daily_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The saved table: day, word, cnt."""
    return _current(spark, state_dir, _committed(spark, state_dir))


def daily_term_counts(spark: SparkSession, base: str, state_dir: str) -> DataFrame:
    """Bring the counts saved in ``state_dir`` up to date with the corpus and return them: day, word, cnt."""
    update_daily_counts(inputs.corpus(spark, base), inputs.stop_list(spark, base), inputs.lexicon(spark, base), state_dir)
    return read_daily_counts(spark, state_dir)
