"""Live title matches equal the join over whole tables, in any order of arrival."""

import datetime as dt
import random
import unicodedata
import uuid

import regex

from lexiflow.plans import inputs, stations
from lexiflow.sources.tables import table
from lexiflow.streaming import matches

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(hours=24)


def _title(text):
    return regex.sub(r"[^\p{L}\p{N}]+", "", unicodedata.normalize("NFKC", text or "").lower())


def _plain(lines, records):
    by_title = {}
    for r in lines:
        if r["written_at"] and _title(r["text"]) and not (r["ingested_at"] and r["ingested_at"] - r["written_at"] > DAY):
            by_title.setdefault(_title(r["text"]), []).append(r)
    return sorted((r["rec_id"], x["line_id"], _title(r["msg"]), x["written_at"], r["logged_at"]) for r in records
                  if r["logged_at"] and not (r["arrived_at"] and r["arrived_at"] - r["logged_at"] > DAY)
                  for x in by_title.get(_title(r["msg"]), []) if dt.timedelta(0) <= r["logged_at"] - x["written_at"] <= HOUR)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_whole_tables(spark, odd, sf001):
    for folder in (odd, sf001):
        got = _rows(matches.title_matches(inputs.corpus(spark, folder), inputs.station_log(spark, folder)))
        assert got == _plain(table(spark, folder, "title_lines").collect(), stations.unique_records(spark, folder).collect())


def test_titles_are_computed_once(spark, sf001):
    events = matches._events(inputs.corpus(spark, sf001), inputs.station_log(spark, sf001))
    plan = matches._titled(events, 24)._jdf.queryExecution().optimizedPlan().toString()
    # One step for lines and one for records.
    assert plan.count("ArrowEvalPython") == 2
