"""Cloud-term, corpus-profile and station queries against SQL over segmented terms.

The dictionary segmentation itself is checked against a brute-force cutter in
test_segment; here its rows are loaded into DuckDB as ``seg`` and every query
built on them is restated in SQL.
"""

import json
import re

import duckdb
import pytest

from lexiflow.operators import terms
from lexiflow.plans import corpus, inputs, stations

from .conftest import TABLES
from .helpers import rows_of, sql_rows

CLOUD = """
WITH cloud AS (
  SELECT s.line_id, s.pos, s.word, t.source_file, t.channel, t.written_at
  FROM seg s JOIN title_lines t USING (line_id)
  ANTI JOIN (SELECT DISTINCT entry FROM stop_entries) x ON s.word = x.entry
  WHERE s.tag <> 'w' AND length(s.word) >= 2
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY pos) AS k FROM cloud
)
"""

SQL = {
    "file_top_terms": CLOUD + """
      SELECT source_file, rank::INT, word, cnt FROM (
        SELECT source_file, word, count(*) AS cnt,
               row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, word) AS rank
        FROM cloud GROUP BY source_file, word) WHERE rank <= 10""",
    "channel_term_counts": CLOUD + """
      SELECT channel, rank::INT, word, cnt FROM (
        SELECT channel, word, count(*) AS cnt,
               row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, word) AS rank
        FROM cloud GROUP BY channel, word) WHERE rank <= 20""",
    "daily_trending_terms": CLOUD + """
      SELECT day, rank::INT, word, cnt FROM (
        SELECT (written_at AT TIME ZONE 'UTC')::DATE AS day, word, count(*) AS cnt,
               row_number() OVER (PARTITION BY (written_at AT TIME ZONE 'UTC')::DATE ORDER BY count(*) DESC, word) AS rank
        FROM cloud WHERE written_at IS NOT NULL GROUP BY 1, 2) WHERE rank <= 10""",
    "new_terms_by_day": CLOUD + """
      SELECT day, count(*) AS new_terms FROM (
        SELECT word, (min(written_at) AT TIME ZONE 'UTC')::DATE AS day FROM cloud
        WHERE written_at IS NOT NULL GROUP BY word) GROUP BY day""",
    "document_frequency": CLOUD + """
      SELECT word, count(DISTINCT source_file) AS files, count(DISTINCT line_id) AS lines, count(*) AS cnt
      FROM cloud GROUP BY word""",
    "idf_weights": CLOUD + """
      SELECT word, count(DISTINCT source_file) AS df,
             ln(((SELECT count(DISTINCT source_file) FROM title_lines) + 1.0) / (count(DISTINCT source_file) + 1.0)) AS idf
      FROM cloud GROUP BY word""",
    "tfidf_keywords": CLOUD + """
      , tf AS (SELECT source_file, word, count(*) AS tf FROM cloud GROUP BY 1, 2)
      , df AS (SELECT word, count(*) AS df FROM tf GROUP BY word)
      , scored AS (SELECT tf.source_file, tf.word, tf.tf, df.df,
                          tf.tf * ln(((SELECT count(DISTINCT source_file) FROM title_lines) + 1.0) / (df.df + 1.0)) AS score
                   FROM tf JOIN df USING (word))
      SELECT source_file, rank::INT, word, tf, df, score FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY score DESC, word) AS rank FROM scored)
      WHERE rank <= 5""",
    "term_bigrams": CLOUD + """
      SELECT a.word AS first, b.word AS second, count(*) AS cnt
      FROM numbered a JOIN numbered b ON a.line_id = b.line_id AND b.k = a.k + 1
      GROUP BY 1, 2 HAVING count(*) >= 2""",
    "term_cooccurrence": CLOUD + """
      SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b, count(*) AS cnt
      FROM numbered a JOIN numbered b ON a.line_id = b.line_id AND b.k - a.k BETWEEN 1 AND 4
      WHERE a.word <> b.word GROUP BY 1, 2 HAVING count(*) >= 2""",
    "line_keywords": CLOUD + """
      , tf AS (SELECT line_id, source_file, word, count(*) AS tf FROM cloud GROUP BY 1, 2, 3)
      , df AS (SELECT word, count(DISTINCT source_file) AS df FROM cloud GROUP BY word)
      , scored AS (SELECT tf.line_id, tf.word,
                          tf.tf * ln(((SELECT count(DISTINCT source_file) FROM title_lines) + 1.0) / (df.df + 1.0)) AS score
                   FROM tf JOIN df USING (word))
      SELECT line_id, rank::INT, word, score FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, word) AS rank FROM scored)
      WHERE rank <= 3""",
    "channel_distinctive_terms": CLOUD + """
      , n AS (SELECT channel, word, count(*) AS a FROM cloud WHERE channel IS NOT NULL GROUP BY 1, 2)
      , t AS (SELECT channel, word, a, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY channel) AS c,
                     sum(a) OVER () - sum(a) OVER (PARTITION BY channel) AS d FROM n)
      , scored AS (SELECT channel, word, a, b, 2 * (a * ln(a / (c * (a + b) / (c + d)))
                     + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * (a + b) / (c + d))) END) AS score
                   FROM t WHERE a * d > b * c)
      SELECT channel, rank::INT, word, a, b::BIGINT, score FROM (
        SELECT *, row_number() OVER (PARTITION BY channel ORDER BY score DESC, word) AS rank FROM scored)
      WHERE rank <= 20""",
    "rising_terms": CLOUD + """
      , n AS (SELECT (written_at AT TIME ZONE 'UTC')::DATE AS day, word, count(*) AS cnt
              FROM cloud WHERE written_at IS NOT NULL GROUP BY 1, 2)
      , scored AS (SELECT x.day, x.word, x.cnt, coalesce(sum(y.cnt), 0)::BIGINT AS before
                   FROM n x LEFT JOIN n y ON x.word = y.word AND y.day BETWEEN x.day - 7 AND x.day - 1 GROUP BY 1, 2, 3)
      SELECT day, rank::INT, word, cnt, before, 7 * cnt / (before + 7) AS score FROM (
        SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * cnt / (before + 7) DESC, cnt DESC, word) AS rank
        FROM scored WHERE day >= (SELECT (min(written_at) AT TIME ZONE 'UTC')::DATE + 7 FROM title_lines))
      WHERE rank <= 10""",
    "term_titles": CLOUD + """
      , n AS (SELECT c.word, t.text, count(DISTINCT t.line_id) AS lines
              FROM cloud c JOIN title_lines t USING (line_id) GROUP BY 1, 2)
      SELECT word, rank::INT, text, lines FROM (
        SELECT *, row_number() OVER (PARTITION BY word ORDER BY lines DESC, text) AS rank FROM n) WHERE rank <= 3""",
    "lexicon_misses": """
      SELECT word, count(*) AS cnt, count(DISTINCT line_id) AS lines FROM seg
      ANTI JOIN (SELECT DISTINCT word AS w FROM lexicon_entries) d ON seg.word = d.w
      WHERE tag = 'han' AND length(word) = 1 GROUP BY word""",
    "vocabulary_stats": CLOUD + """
      SELECT (SELECT count(*) FROM title_lines) AS lines,
             (SELECT count(*) FROM title_lines WHERE regexp_full_match(text, '[\\s\\p{Z}]*')) AS blank_lines,
             (SELECT count(*) FROM plain) AS terms, (SELECT count(DISTINCT word) FROM plain) AS distinct_terms,
             (SELECT count(*) FROM cloud) AS cloud_terms, (SELECT count(DISTINCT word) FROM cloud) AS distinct_cloud_terms""",
    "stopword_hit_rate": """
      WITH t AS (SELECT p.line_id, p.word FROM plain p WHERE p.tag <> 'w')
      SELECT l.source_file, count(t.word) AS terms,
             count(t.word) FILTER (WHERE t.word IN (SELECT entry FROM stop_entries)) AS stopped,
             CASE WHEN count(t.word) > 0 THEN (count(t.word) FILTER (WHERE t.word IN (SELECT entry FROM stop_entries)))::DOUBLE / count(t.word) END AS share
      FROM title_lines l LEFT JOIN t USING (line_id) GROUP BY l.source_file""",
    "repeated_lines": """
      SELECT text, count(*) AS lines, count(DISTINCT source_file) AS files, min(line_id) AS first_line_id
      FROM title_lines WHERE NOT regexp_full_match(text, '[\\s\\p{Z}]*') GROUP BY text HAVING count(*) >= 2""",
    "line_length_stats": """
      SELECT source_file, count(*) AS lines,
             count(*) FILTER (WHERE regexp_full_match(text, '[\\s\\p{Z}]*')) AS blank_lines,
             sum(length(text))::BIGINT AS chars, max(length(text))::INT AS max_chars, max(line_no)::INT AS max_line_no
      FROM title_lines GROUP BY source_file""",
    "term_length_histogram": """
      SELECT tag, length(word)::INT AS length, count(*) AS terms, count(DISTINCT word) AS distinct_words
      FROM plain GROUP BY 1, 2""",
}


@pytest.fixture(scope="module")
def con(spark, sf001):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    seg = corpus.segment_with_lexicon(spark, sf001).toPandas()
    plain = corpus.segment(spark, sf001).toPandas()
    c.register("seg_df", seg)
    c.register("plain_df", plain)
    c.execute("CREATE TABLE seg AS SELECT * FROM seg_df")
    c.execute("CREATE TABLE plain AS SELECT * FROM plain_df")
    return c


@pytest.mark.parametrize("name", sorted(SQL))
def test_corpus_query(spark, sf001, con, name):
    assert rows_of(getattr(corpus, name)(spark, sf001)) == sql_rows(con, SQL[name])


STATION_SQL = {
    "station_top_messages": stations.UNIQUE_RECORDS_SQL + """
      SELECT station_id, rank::INT, msg, records FROM (
        SELECT station_id, msg, count(*) AS records,
               row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, msg) AS rank
        FROM uniq GROUP BY 1, 2) WHERE rank <= 3""",
    "hourly_station_counts": stations.UNIQUE_RECORDS_SQL + """
      SELECT station_id, time_bucket(INTERVAL 1 HOUR, logged_at AT TIME ZONE 'UTC') AS hour, count(*) AS records,
             sum(weight)::BIGINT AS total_weight FROM uniq GROUP BY 1, 2""",
    "query_records": stations.READ_RECORDS_DROP_SQL.replace(
        "SELECT rec_id, station_id, msg, weight FROM valid",
        "SELECT station_id, count(*) AS records, sum(weight)::BIGINT AS total_weight FROM valid GROUP BY 1"),
}


@pytest.mark.parametrize("name", sorted(STATION_SQL))
def test_station_query(spark, sf001, con, name):
    assert rows_of(getattr(stations, name)(spark, sf001)) == sql_rows(con, STATION_SQL[name])


def test_malformed_report_counts_each_id_once(spark, sf001):
    report = stations.malformed_line_report(spark, sf001).collect()
    log = spark.read.parquet(f"{sf001}/station_lines.parquet").dropDuplicates(["rec_id"])
    valid = stations.station_records_ingest(spark, sf001).count()
    assert sum(r["lines"] for r in report) + valid == log.count()
    assert {r["reason"] for r in report} <= {"blank", "too_few_fields", "bad_weight"}


def test_station_daily_cloud(spark, sf001, con):
    seg = stations.unique_records(spark, sf001)
    rows = terms.segment_rows(seg, inputs.lexicon(spark, sf001), keep=("rec_id",), text_col="msg", key="rec_id")
    con.register("msg_seg_df", rows.toPandas())
    con.execute("CREATE OR REPLACE TABLE msg_seg AS SELECT * FROM msg_seg_df")
    sql = stations.UNIQUE_RECORDS_SQL + """
      , cloud AS (
        SELECT u.station_id, (u.logged_at AT TIME ZONE 'UTC')::DATE AS day, s.word, u.weight
        FROM msg_seg s JOIN uniq u USING (rec_id)
        ANTI JOIN (SELECT DISTINCT entry FROM stop_entries) x ON s.word = x.entry
        WHERE s.tag <> 'w' AND length(s.word) >= 2)
      SELECT station_id, day, rank::INT, word, score FROM (
        SELECT station_id, day, word, sum(weight)::BIGINT AS score,
               row_number() OVER (PARTITION BY station_id, day ORDER BY sum(weight) DESC, word) AS rank
        FROM cloud GROUP BY 1, 2, 3) WHERE rank <= 10"""
    assert rows_of(stations.station_daily_cloud(spark, sf001)) == sql_rows(con, sql)


def test_term_titles_ranks_numbers_instead_of_texts(spark, sf0001):
    plan = corpus.term_titles(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    ranked = [line for line in plan.splitlines() if "WindowGroupLimit" in line or "Window [" in line]
    assert ranked and not any("text#" in line for line in ranked)
