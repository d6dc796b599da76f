"""Live matches between station records and the corpus lines that carried the same title shortly before.

Neither stream has to be in order or keep up with the other. What has arrived is kept in
files sorted by the day of its event, not in the query's state, and each batch is matched
with the days that it touches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.normalize import title_of
from ..functions.timeparts import utc_day
from ..session import checkpointed
from ..sources import records as rec
from .common import batch_path, file_stream
from .jobs import CORPUS_SCHEMA, STATION_SCHEMA

_SEEN = "line BOOLEAN, id BIGINT, title STRING, at TIMESTAMP, day DATE, batch_id BIGINT"
_MATCHES = "rec_id BIGINT, line_id BIGINT, title STRING, written_at TIMESTAMP, logged_at TIMESTAMP, batch_id BIGINT"
_HOUR = 3_600_000_000


def _events(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Corpus lines and raw station lines in one shape: line, id, text, at, arrived."""
    return (lines.select(F.lit(True).alias("line"), F.col("line_id").alias("id"), "text",
                         F.col("written_at").alias("at"), F.col("ingested_at").alias("arrived"))
            .unionByName(log.select(F.lit(False).alias("line"), F.col("rec_id").alias("id"), F.col("line").alias("text"),
                                    F.col("logged_at").alias("at"), F.col("arrived_at").alias("arrived"))))


def _titled(events: DataFrame, lateness_hours: int) -> DataFrame:
    """Timely lines and valid records: line, id, title, at, day. Redelivered records are there once.

    Titles can be empty. A filter on them here would compute every title twice, before the filter and after it.
    """
    late = F.unix_micros("arrived") - F.unix_micros("at") > lateness_hours * _HOUR
    timely = events.where("at IS NOT NULL").where(~F.coalesce(late, F.lit(False)))
    lines = timely.where("line").select("line", "id", "text", "at")
    records = rec.read_records(rec.unique_deliveries(timely.where("NOT line")), on_error="drop", line_col="text",
                               keep=("line", "id", "at")).select("line", "id", F.col("msg").alias("text"), "at")
    return lines.unionByName(records).select("line", "id", title_of(F.col("text")).alias("title"), "at", utc_day(F.col("at")).alias("day"))


def _matched(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Records with the lines of equal title written from 0 to 1 hour before.

    The join is on title and hour, each line being filed under its own hour and the next,
    so that a title repeated for months meets an hour's records only.
    """
    hour = F.floor(F.unix_micros("at") / _HOUR)
    filed = lines.select(F.col("id").alias("line_id"), "title", F.col("at").alias("written_at"),
                         F.explode(F.array(hour, hour + 1)).alias("hour"))
    logged = records.select(F.col("id").alias("rec_id"), "title", F.col("at").alias("logged_at"), hour.alias("hour"))
    gap = F.unix_micros("logged_at") - F.unix_micros("written_at")
    return (logged.join(filed, ["title", "hour"]).where(gap.between(0, _HOUR))
            .select("rec_id", "line_id", "title", "written_at", "logged_at"))


def title_matches(lines: DataFrame, log: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Matches over whole tables: rec_id, line_id, title, written_at, logged_at."""
    events = _titled(_events(lines, log), lateness_hours).where("title <> ''")
    return _matched(events.where("line"), events.where("NOT line"))


def start_title_matches(spark: SparkSession, lines_dir: str, log_dir: str, out_dir: str, checkpoint: str,
                        lateness_hours: int = 24, max_files_per_trigger: int | None = None,
                        once_available: bool = True) -> StreamingQuery:
    """Match both streams as they arrive; each batch writes its matches below ``{out_dir}/matches``.

    Lines and records that arrive more than ``lateness_hours`` after their time are
    skipped. The result is that of ``title_matches`` in any order of arrival. A replayed batch
    replaces its own folders and sees only earlier batches.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = checkpointed(_titled(batch, lateness_hours)).where("title <> ''")
        days = [r["day"] for r in new.select("day").distinct().collect()]
        near = {day + timedelta(step) for day in days for step in (-1, 0, 1)}
        seen_dir = f"{out_dir}/seen"
        spark.createDataFrame([], _SEEN).write.mode("ignore").partitionBy("batch_id").parquet(seen_dir)
        seen = spark.read.schema(_SEEN).parquet(seen_dir).where((F.col("batch_id") < batch_id) & F.col("day").isin(list(near)))
        old_lines, old_records = seen.where("line"), seen.where("NOT line")
        records = checkpointed(new.where("NOT line").join(old_records.select("id"), "id", "left_anti"))
        lines = new.where("line")
        found = _matched(lines.unionByName(old_lines.drop("batch_id")), records).unionByName(_matched(lines, old_records))
        found.write.mode("overwrite").parquet(batch_path(f"{out_dir}/matches", batch_id))
        # Sorted by day, so that later reads of a few days skip most row groups.
        (lines.unionByName(records.select(lines.columns)).sortWithinPartitions("day").write.mode("overwrite")
         .parquet(batch_path(seen_dir, batch_id)))

    events = _events(file_stream(spark, lines_dir, CORPUS_SCHEMA, max_files_per_trigger),
                     file_stream(spark, log_dir, STATION_SCHEMA, max_files_per_trigger))
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if once_available else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_title_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All matches so far: rec_id, line_id, title, written_at, logged_at."""
    return spark.read.schema(_MATCHES).parquet(f"{out_dir}/matches").drop("batch_id")
