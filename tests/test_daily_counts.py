"""The saved daily counts equal one count of the whole corpus, however its lines arrive."""

import random
import uuid

import pytest
from pyspark.sql import functions as F

from lexiflow.functions.timeparts import utc_day
from lexiflow.operators import terms
from lexiflow.operators.lexicon import Lexicon
from lexiflow.plans import daily_counts, inputs
from lexiflow.session import checkpoint_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _whole(lines, stop, lexicon):
    rows = terms.cloud_term_rows(lines.withColumn("day", utc_day(F.col("written_at"))).where("day IS NOT NULL"),
                                 stop, lexicon, keep=("day",))
    return _rows(rows.groupBy("day", "word").agg(F.count("*").alias("cnt")))


@pytest.fixture
def state(spark):
    return f"{checkpoint_root(spark)}/test-daily-{uuid.uuid4().hex[:8]}"


def test_any_split_gives_the_same_rows(spark, odd, state):
    lines, stop, lexicon = inputs.corpus(spark, odd), inputs.stop_list(spark, odd), inputs.lexicon(spark, odd)
    # Cut across days of arrival, so that most days are counted in two runs.
    part = F.pmod(F.xxhash64("line_id", "text"), F.lit(3))
    counted = [daily_counts.update_daily_counts(some, stop, lexicon, state)
               for some in (lines.where(part < 1), lines.where(part < 2), lines.where(part < 2), lines, lines)]
    assert counted[2] == counted[4] == 0 and sum(counted) == lines.count()
    assert _rows(daily_counts.read_daily_counts(spark, state)) == _whole(lines, stop, lexicon)


def test_repeated_rows_and_stopped_runs(spark, state, monkeypatch):
    rng = random.Random(8)
    days = ["2026-10-01 23:59:59", "2026-10-02 00:00:00", None]
    rows = [(rng.randrange(9), f"word{rng.randrange(5)} other", rng.choice(days), rng.choice(days)) for _ in range(60)]
    frame = lambda n: spark.createDataFrame(rows[:n], "line_id BIGINT, text STRING, w STRING, i STRING").select(
        "line_id", "text", F.to_timestamp("w").alias("written_at"), F.to_timestamp("i").alias("ingested_at"))
    stop, lexicon = inputs.StopList.from_table(spark.createDataFrame([("other",)], "entry STRING"), "entry"), Lexicon.empty()
    daily_counts.update_daily_counts(frame(20), stop, lexicon, state)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(daily_counts, "_current", stopped)
        with pytest.raises(RuntimeError):
            daily_counts.update_daily_counts(frame(45), stop, lexicon, state)
    assert _rows(daily_counts.read_daily_counts(spark, state)) == _whole(frame(20), stop, lexicon)
    daily_counts.update_daily_counts(frame(45), stop, lexicon, state)
    daily_counts.update_daily_counts(frame(60), stop, lexicon, state)
    assert _rows(daily_counts.read_daily_counts(spark, state)) == _whole(frame(60), stop, lexicon)


def test_empty_corpus(spark, state):
    empty = spark.createDataFrame([], "line_id BIGINT, text STRING, written_at TIMESTAMP, ingested_at TIMESTAMP")
    stop = inputs.StopList.from_table(spark.createDataFrame([], "entry STRING"), "entry")
    assert daily_counts.update_daily_counts(empty, stop, Lexicon.empty(), state) == 0
    assert daily_counts.read_daily_counts(spark, state).collect() == []


def test_new_lines_are_read_once(spark, state):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    lines = spark.range(20).select(F.col("id").alias("line_id"), seen(F.concat(F.lit("word"), "id")).alias("text"),
                                   F.to_timestamp(F.lit("2026-10-01 12:00:00")).alias("written_at"),
                                   F.to_timestamp(F.lit("2026-10-01 12:00:00")).alias("ingested_at"))
    stop = inputs.StopList.from_table(spark.createDataFrame([], "entry STRING"), "entry")
    assert daily_counts.update_daily_counts(lines, stop, Lexicon.empty(), state) == 20
    assert read.value == 20


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_days_of_arrival_in_any_time_zone(spark, state, zone):
    times = ["1900-01-01T00:00:00Z", "2026-10-01T00:00:00Z", "2026-10-02T23:59:59.999999Z", None, "9999-12-31T12:00:00Z"]
    frame = lambda some: spark.createDataFrame([(k, "word", t) for k, t in enumerate(times) if k in some], "line_id BIGINT, text STRING, t STRING").select(
        "line_id", "text", F.to_timestamp(F.lit("2026-10-01T12:00:00Z")).alias("written_at"), F.col("t").cast("timestamp").alias("ingested_at"))
    stop = inputs.StopList.from_table(spark.createDataFrame([], "entry STRING"), "entry")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        counted = [daily_counts.update_daily_counts(frame(some), stop, Lexicon.empty(), state) for some in ([1, 2], [1, 2, 3], range(5))]
        assert counted == [2, 1, 2]
        assert [r["cnt"] for r in daily_counts.read_daily_counts(spark, state).collect()] == [5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
