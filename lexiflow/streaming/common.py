"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..session import checkpointed


# Files taken into one batch, in bytes, where the caller sets no number of files.
BATCH_BYTES = 2 << 30


def file_stream(spark: SparkSession, source_dir: str, schema: StructType | str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``source_dir``, oldest first.

    A batch takes what has arrived, up to ``BATCH_BYTES``, so that many small files don't
    make many batches; ``max_files_per_trigger`` bounds it by a number of files instead.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(source_dir)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with an available-now trigger has processed all input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one batch's output; rewriting it makes a replayed batch idempotent."""
    return f"{root}/batch_id={batch_id}"


COUNTS_SCHEMA = "word STRING, cnt BIGINT, batch_id BIGINT, slot INT"


def add_counts(words: DataFrame, counts_dir: str, batch_id: int) -> None:
    """Add the words of a batch, one per row, to the running counts in ``counts_dir``.

    Two versions of the counts are kept. A batch reads the version of the batch
    before and replaces the older one, so a replayed batch makes the same
    counts again, and the query's state doesn't grow with the vocabulary.
    """
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    if batch_id > 0:
        before = words.sparkSession.read.parquet(f"{counts_dir}/slot={(batch_id - 1) % 2}").select("word", "cnt")
        counts = before.unionByName(counts).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    (counts.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").parquet(f"{counts_dir}/slot={batch_id % 2}"))


def running_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The counts after the latest batch: word, cnt."""
    versions = spark.read.schema(COUNTS_SCHEMA).parquet(counts_dir)
    latest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where((F.col("batch_id") == latest) & (F.col("slot") == (latest or 0) % 2)).select("word", "cnt")


def first_deliveries(batch: DataFrame, key: str, day: Column, ledger_dir: str, batch_id: int) -> DataFrame:
    """The rows of a batch whose ``key`` no earlier batch held, each key once.

    Keys are kept in files sorted by ``day``, a date that every delivery of a key shares, and
    not in the query's state: a batch skips most keys of other days. A replayed batch
    finds the same rows again.
    """
    spark = batch.sparkSession
    new = checkpointed(batch.dropDuplicates([key]).withColumn("_day", F.coalesce(day, F.lit("1970-01-01").cast("date"))))
    schema = f"{key} {new.schema[key].dataType.simpleString()}, _day DATE, batch_id BIGINT"
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch_id").parquet(ledger_dir)
    days = [r["_day"] for r in new.select("_day").distinct().collect()]
    held = (spark.read.schema(schema).parquet(ledger_dir)
            .where((F.col("batch_id") < batch_id) & F.col("_day").isin(days)).select(key, "_day"))
    fresh = checkpointed(new.join(held, [key, "_day"], "left_anti"))
    fresh.select(key, "_day").sortWithinPartitions("_day").write.mode("overwrite").parquet(batch_path(ledger_dir, batch_id))
    return fresh.drop("_day").select(batch.columns)
