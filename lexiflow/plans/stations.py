"""Station-log jobs over ``station_lines``: ingestion, message counts and delivery reports.

Records are parsed from raw ``station::message::weight`` lines. Jobs that
count records take each ``rec_id`` once (a redelivered line is a whole-row
copy); the strict reader and the message-frequency report count every
delivered line, as the original programs did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.layouts import RECORD, render
from ..functions.normalize import title_of
from ..functions.timeparts import seconds_between, utc_day, utc_hour
from ..operators import ranking, terms
from ..operators.near_texts import near_texts
from ..operators.recommend import recommended_items
from ..operators.similarity import block_cosine
from ..sources import records as rec
from ..session import checkpointed, work_dir
from . import inputs

RECORDS_VIEW = "station_records"

# Per station: number of records and total weight.
STATION_TOTALS_SQL = f"""
SELECT station_id, count(*) AS records, sum(CAST(weight AS BIGINT)) AS total_weight
FROM {RECORDS_VIEW}
GROUP BY station_id
"""

# The most frequent messages, as a 32-bit count.
MESSAGE_FREQUENCY_SQL = f"""
SELECT msg, CAST(count(msg) AS INT) AS count
FROM {RECORDS_VIEW}
GROUP BY msg
ORDER BY count DESC, msg ASC
"""

_DUCK_VALID = r"""
WITH parsed AS (
  SELECT *, string_split(line, '::') AS f FROM station_lines
), valid AS (
  SELECT *, f[1] AS station_id, f[2] AS msg, TRY_CAST(f[3] AS INTEGER) AS weight FROM parsed
  WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
)
"""

READ_RECORDS_DROP_SQL = _DUCK_VALID + "SELECT rec_id, station_id, msg, weight FROM valid"

UNIQUE_RECORDS_SQL = _DUCK_VALID + """, uniq AS (
  SELECT DISTINCT rec_id, station_id, msg, weight, logged_at, arrived_at, source_file FROM valid
)
"""

MESSAGE_FREQUENCY_DUCK_SQL = _DUCK_VALID + """
SELECT msg, CAST(count(*) AS INTEGER) AS count FROM valid GROUP BY msg ORDER BY count DESC, msg
"""

WEIGHTED_MESSAGE_FREQUENCY_SQL = UNIQUE_RECORDS_SQL + """
SELECT msg, count(*) AS records, CAST(sum(weight) AS BIGINT) AS total_weight FROM uniq GROUP BY msg
"""

STATION_MESSAGE_COUNTS_SQL = UNIQUE_RECORDS_SQL + """
SELECT station_id, msg, count(*) AS records, CAST(sum(weight) AS BIGINT) AS total_weight
FROM uniq GROUP BY station_id, msg
"""

MESSAGE_STATION_SPREAD_SQL = UNIQUE_RECORDS_SQL + """
SELECT msg, count(DISTINCT station_id) AS stations, count(*) AS records FROM uniq GROUP BY msg
"""

LATE_RECORD_REPORT_SQL = UNIQUE_RECORDS_SQL + """
SELECT station_id, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(logged_at) > 3600000000) AS late,
       CAST(max(floor((epoch_us(arrived_at) - epoch_us(logged_at)) / 1000000)) AS BIGINT) AS max_delay_s
FROM uniq GROUP BY station_id
"""

STATION_TOP_MESSAGES_SQL = UNIQUE_RECORDS_SQL + """
SELECT station_id, rank::INTEGER AS rank, msg, records FROM (
  SELECT station_id, msg, count(*) AS records,
         row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, msg) AS rank
  FROM uniq GROUP BY 1, 2) WHERE rank <= 3
"""

HOURLY_STATION_COUNTS_SQL = UNIQUE_RECORDS_SQL + """
SELECT station_id, time_bucket(INTERVAL 1 HOUR, logged_at AT TIME ZONE 'UTC') AS hour, count(*) AS records,
       sum(weight)::BIGINT AS total_weight
FROM uniq GROUP BY 1, 2
"""

QUERY_RECORDS_DUCK_SQL = _DUCK_VALID + """
SELECT station_id, count(*) AS records, sum(weight)::BIGINT AS total_weight FROM valid GROUP BY 1
"""

FORMAT_ROWS_SQL = _DUCK_VALID + """
SELECT rec_id, 'Record{stationId=''' || station_id || ''', weight=' || weight || ', msg=''' || msg || '''}' AS line
FROM valid
"""

MALFORMED_LINE_REPORT_SQL = r"""
WITH once AS (
  SELECT DISTINCT rec_id, source_file, line FROM station_lines
), parsed AS (
  SELECT *, string_split(line, '::') AS f FROM once
), classified AS (
  SELECT *, list_position(list_reverse(list_transform(f, lambda x: x <> '')), true) AS tail,
         len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS ok
  FROM parsed
), bad AS (
  SELECT rec_id, source_file,
         CASE WHEN line = '' THEN 'blank'
              WHEN coalesce(len(f) - tail + 1, 0) < 3 THEN 'too_few_fields'
              ELSE 'bad_weight' END AS reason
  FROM classified WHERE NOT ok
)
SELECT source_file, reason, count(*) AS lines, min(rec_id) AS example_rec_id FROM bad GROUP BY 1, 2
"""

STATION_RECORDS_INGEST_SQL = UNIQUE_RECORDS_SQL + """
SELECT rec_id, station_id, msg, weight, logged_at, arrived_at, source_file FROM uniq
"""

REDELIVERY_REPORT_SQL = """
SELECT source_file, count(*) AS delivered, count(DISTINCT rec_id) AS distinct_ids,
       count(*) - count(DISTINCT rec_id) AS redelivered
FROM station_lines GROUP BY source_file
"""


def unique_records(spark: SparkSession, base: str) -> DataFrame:
    """Valid records, each ``rec_id`` once, with times and file:
    rec_id, station_id, msg, weight, logged_at, arrived_at, source_file."""
    log = rec.unique_deliveries(inputs.station_log(spark, base))
    cols = ["rec_id", "station_id", "msg", "weight", "logged_at", "arrived_at", "source_file"]
    return rec.read_records(log, on_error="drop",
                            keep=("rec_id", "logged_at", "arrived_at", "source_file")).select(*cols)


def read_records(spark: SparkSession, base: str) -> DataFrame:
    """Strict ingestion: station_id, msg, weight for every line; any malformed line fails the job."""
    return rec.read_records(inputs.station_log(spark, base), on_error="fail")


def read_records_drop(spark: SparkSession, base: str) -> DataFrame:
    """Lenient ingestion: rec_id, station_id, msg, weight of every valid delivered line."""
    return rec.read_records(inputs.station_log(spark, base), on_error="drop", keep=("rec_id",))


def format_rows(spark: SparkSession, base: str) -> DataFrame:
    """Records rendered in the record layout: rec_id, line."""
    records = read_records_drop(spark, base)
    return records.select("rec_id", render(RECORD, "station_id", "weight", "msg").alias("line"))


def query_records(spark: SparkSession, base: str, view: str = RECORDS_VIEW) -> DataFrame:
    """Records registered as a SQL view and queried: station_id, records, total_weight."""
    read_records_drop(spark, base).createOrReplaceTempView(view)
    return spark.sql(STATION_TOTALS_SQL.replace(RECORDS_VIEW, view))


def message_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Records per whole message, most frequent first: msg, count INT."""
    records = read_records_drop(spark, base)
    return (records.groupBy("msg").agg(F.count("msg").cast("int").alias("count"))
            .orderBy(F.col("count").desc(), F.col("msg").asc()))


def message_frequency_report(spark: SparkSession, base: str, mode: str = "fail", k: int = 20,
                             out_dir: str | None = None) -> DataFrame:
    """Parse, validate, register and query station lines; the ``k`` most frequent messages.

    ``mode='fail'`` stops at the first malformed line. ``mode='drop'`` writes
    malformed lines with rec_id and reason to ``{out_dir}/quarantine`` and
    leaves them out. Returns msg, count INT, ordered by count then msg.
    """
    log = inputs.station_log(spark, base)
    records = rec.read_records(log, on_error=mode, keep=("rec_id",))
    if mode == "drop":
        target = out_dir or work_dir(spark, "message_frequency_report")
        rec.quarantine(log, keep=("rec_id",)).write.mode("overwrite").parquet(f"{target}/quarantine")
    view = f"{RECORDS_VIEW}_report"
    records.createOrReplaceTempView(view)
    return spark.sql(MESSAGE_FREQUENCY_SQL.replace(RECORDS_VIEW, view)).limit(k)


def message_frequency_report_quarantined(spark: SparkSession, base: str, k: int = 20,
                                         out_dir: str | None = None) -> DataFrame:
    """The message-frequency report in drop mode: malformed lines quarantined, not fatal."""
    return message_frequency_report(spark, base, "drop", k, out_dir)


def station_records_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed record table and quarantine, each rec_id once, written idempotently.

    Both tables are derived from the whole log and written in overwrite mode,
    so a rerun, or a restart after a failure at any point, leaves exactly the
    result of one clean run. Returns the record table read back from storage.
    """
    target = out_dir or work_dir(spark, "station_records_ingest")
    log = rec.unique_deliveries(inputs.station_log(spark, base))
    records = rec.read_records(log, on_error="drop",
                               keep=("rec_id", "logged_at", "arrived_at", "source_file"))
    (records.select("rec_id", "station_id", "msg", "weight", "logged_at", "arrived_at", "source_file")
     .write.mode("overwrite").parquet(f"{target}/records"))
    rec.quarantine(log, keep=("rec_id", "source_file")).write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/records")


def weighted_message_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Records and summed weight per message: msg, records, total_weight."""
    return (unique_records(spark, base).groupBy("msg")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("weight").cast("bigint").alias("total_weight")))


def station_message_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records and summed weight per station and message: station_id, msg, records, total_weight."""
    return (unique_records(spark, base).groupBy("station_id", "msg")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("weight").cast("bigint").alias("total_weight")))


def station_top_messages(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent messages of each station: station_id, rank, msg, records."""
    counts = unique_records(spark, base).groupBy("station_id", "msg").agg(F.count(F.lit(1)).alias("records"))
    top = ranking.top_n_per_group(counts, ["station_id"], [F.col("records").desc(), F.col("msg").asc()], n)
    return top.select("station_id", "rank", "msg", "records")


def message_station_spread(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stations and records per message: msg, stations, records."""
    per_pair = unique_records(spark, base).groupBy("msg", "station_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("msg").agg(F.count(F.lit(1)).alias("stations"), F.sum("n").alias("records"))


def hourly_station_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records and weight per station per UTC hour of logging: station_id, hour, records, total_weight."""
    return (unique_records(spark, base)
            .groupBy("station_id", utc_hour(F.col("logged_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("weight").cast("bigint").alias("total_weight")))


def late_record_report(spark: SparkSession, base: str, limit_s: int = 3600) -> DataFrame:
    """Records arriving more than ``limit_s`` seconds after logging: station_id, records, late, max_delay_s."""
    recs = unique_records(spark, base)
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("logged_at")
    return recs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(delay_us > F.lit(limit_s * 1_000_000), 1)).alias("late"),
        F.max(seconds_between(F.col("logged_at"), F.col("arrived_at"))).alias("max_delay_s"))


def malformed_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Malformed lines per file and reason, each rec_id once: source_file, reason, lines, example_rec_id."""
    log = rec.unique_deliveries(inputs.station_log(spark, base))
    bad = rec.quarantine(log, keep=("rec_id", "source_file"))
    return bad.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines"),
                                                     F.min("rec_id").alias("example_rec_id"))


def redelivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Delivered rows, distinct ids and redeliveries per file: source_file, delivered, distinct_ids, redelivered."""
    log = inputs.station_log(spark, base)
    per_id = log.groupBy("source_file", "rec_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_id.groupBy("source_file").agg(F.sum("n").alias("delivered"), F.count(F.lit(1)).alias("distinct_ids"))
    return out.withColumn("redelivered", F.col("delivered") - F.col("distinct_ids"))


def approx_distinct_messages_per_station(spark: SparkSession, base: str) -> DataFrame:
    """Distinct messages per station: station_id, records, messages.

    Two stacked counts, first per station and message, give the exact figure
    at the cost of one shuffle of partial counts, so no sketch is needed.
    """
    per_message = unique_records(spark, base).groupBy("station_id", "msg").agg(F.count(F.lit(1)).alias("n"))
    return per_message.groupBy("station_id").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("messages"))


def station_term_cloud(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """Weighted cloud of station messages: word, score (summed weight), records; top ``k`` by score."""
    arrays = terms.cloud_term_arrays(unique_records(spark, base), inputs.stop_list(spark, base),
                                     inputs.lexicon(spark, base), keep=("rec_id", "weight"), text_col="msg", key="rec_id")
    scored = terms.marked_rows(arrays, ("weight",)).groupBy("word").agg(
        F.sum("weight").cast("bigint").alias("score"), F.sum("first").alias("records"))
    return ranking.top_k(scored, k, [F.col("score").desc(), F.col("word").asc()])


def _titles(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Titles of the records (title, records, total_weight) and of the corpus lines (title, lines)."""
    def titled(rows: DataFrame, column: str) -> DataFrame:
        return rows.withColumn("title", title_of(F.col(column))).where("title <> ''")

    messages = unique_records(spark, base).groupBy("msg").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w"))
    texts = inputs.corpus(spark, base).groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    return (titled(messages, "msg").groupBy("title").agg(F.sum("n").alias("records"), F.sum("w").alias("total_weight")),
            titled(texts, "text").groupBy("title").agg(F.sum("n").alias("lines")))


def message_corpus_matches(spark: SparkSession, base: str) -> DataFrame:
    """Demand at the stations against the corpus: title, records, total_weight, lines.

    Texts are compared by their title: the NFKC form in lower case, letters and
    numbers only. Every title of a record returns, with the corpus lines that
    carry the same one.
    """
    demand, supply = _titles(spark, base)
    return demand.join(supply, "title", "left").select("title", "records", "total_weight",
                                                        F.coalesce("lines", F.lit(0)).alias("lines"))


def message_near_titles(spark: SparkSession, base: str, percent: int = 70) -> DataFrame:
    """Corpus titles written almost like station titles that the corpus lacks:
    title, corpus_title, cosine, records, lines.

    Titles are compared by their pairs of adjacent characters.
    """
    demand, supply = (checkpointed(titles) for titles in _titles(spark, base))
    missing = demand.join(supply, "title", "left_anti")
    near = near_texts(missing.select(F.col("title").alias("text")), supply.select(F.col("title").alias("text")), percent)
    return (near.select(F.col("a").alias("title"), F.col("b").alias("corpus_title"), "cosine").join(missing, "title")
            .join(supply.withColumnRenamed("title", "corpus_title"), "corpus_title")
            .select("title", "corpus_title", "cosine", "records", "lines"))


def station_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Cosine between stations by the cloud terms of their messages: station_a, station_b, cosine."""
    recs = unique_records(spark, base)
    rows = terms.cloud_term_rows(recs, inputs.stop_list(spark, base), inputs.lexicon(spark, base),
                                 keep=("station_id",), text_col="msg", key="rec_id")
    vectors = rows.groupBy("station_id", "word").agg(F.count(F.lit(1)).alias("cnt"))
    pairs = block_cosine(vectors, "station_id", "word", "cnt", upper_only=True)
    return pairs.select(F.col("key_a").alias("station_a"), F.col("key_b").alias("station_b"), "cosine")


def station_recommendations(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` messages that each station has not had and that weigh most at similar stations:
    station_id, rank, msg, score."""
    weights = (unique_records(spark, base).where("msg <> ''").groupBy("station_id", "msg")
               .agg(F.sum("weight").alias("weight")))
    return recommended_items(weights, "station_id", "msg", "weight", n)


def station_daily_cloud(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Per station and UTC day of logging, the ``n`` heaviest cloud terms weighted by record weight:
    station_id, day, rank, word, score."""
    recs = unique_records(spark, base).withColumn("day", utc_day(F.col("logged_at")))
    rows = terms.cloud_term_rows(recs, inputs.stop_list(spark, base), inputs.lexicon(spark, base),
                                 keep=("station_id", "day", "weight"), text_col="msg", key="rec_id")
    scored = rows.groupBy("station_id", "day", "word").agg(F.sum("weight").cast("bigint").alias("score"))
    top = ranking.top_n_per_group(scored, ["station_id", "day"], [F.col("score").desc(), F.col("word").asc()], n)
    return top.select("station_id", "day", "rank", "word", "score")
