"""Loading of the workload's inputs from a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.lexicon import Lexicon
from ..operators.stoplist import StopList
from ..sources.tables import spread, table


def corpus(spark: SparkSession, base: str) -> DataFrame:
    """Corpus lines: line_id, source_file, line_no, text, channel, written_at, ingested_at."""
    return spread(table(spark, base, "title_lines"))


def stop_list(spark: SparkSession, base: str) -> StopList:
    """The stop list, one entry per row, untrimmed."""
    return StopList.from_table(table(spark, base, "stop_entries"), "entry")


_LEXICONS: dict = {}


def lexicon(spark: SparkSession, base: str) -> Lexicon:
    """The segmentation dictionary.

    A compiled lexicon is kept per session, table path and modification
    time, so jobs run one after another compile it once.
    """
    path = f"{base.rstrip('/')}/lexicon_entries.parquet"
    try:
        stamp = os.path.getmtime(path)
    except OSError:
        stamp = None
    cache_key = (spark.sparkContext.applicationId, path, stamp)
    if stamp is not None and cache_key in _LEXICONS:
        return _LEXICONS[cache_key]
    built = Lexicon.from_table(table(spark, base, "lexicon_entries"), "word")
    if stamp is not None and built.compiled:
        _LEXICONS[cache_key] = built
    return built


def lexicon_words(spark: SparkSession, base: str) -> DataFrame:
    """Distinct dictionary words as stored: ``word``."""
    return table(spark, base, "lexicon_entries").select("word").where("word IS NOT NULL").distinct()


def station_log(spark: SparkSession, base: str) -> DataFrame:
    """Raw station log lines: rec_id, source_file, line, logged_at, arrived_at."""
    return spread(table(spark, base, "station_lines"))


def word_store(spark: SparkSession, base: str) -> DataFrame:
    """The document store: oid, doc."""
    return table(spark, base, "word_store").select("oid", "doc")
