"""Publishing jobs: compute a result, write it as text or documents, return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.layouts import BRACKET, render
from ..functions.packing import pack_weights as pack
from ..operators.stoplist import StopList
from ..session import checkpointed, work_dir
from ..sources import collection as coll
from ..sources.sinks import write_lines, write_weights
from .corpus import top_terms, word_count_tokens


def pack_weights(spark: SparkSession, base: str) -> DataFrame:
    """The top terms folded into one packed row: my_word, words."""
    return pack(top_terms(spark, base))


def top_terms_publish(spark: SparkSession, base: str, out_dir: str | None = None,
                      store_dir: str | None = None, k: int = 100, stop_path: str | None = None) -> DataFrame:
    """Flagship job: rank word weights, write them as ``(word,cnt)`` lines and store them packed.

    The ranking (at most ``k`` rows) is checkpointed once and feeds both
    sinks: the weight lines replace earlier output at ``{out_dir}/weights``,
    and one document with the packed ``my_word`` list is appended to the
    JSON Lines collection at ``store_dir``. With ``stop_path`` the stop list
    is read from text files there, one untrimmed entry per line. Returns
    word, cnt.
    """
    target = out_dir or work_dir(spark, "top_terms_publish")
    store = store_dir or f"{target}/store"
    stop = StopList.from_text(spark, stop_path) if stop_path else None
    weights = checkpointed(top_terms(spark, base, k, stop=stop))
    write_weights(weights, f"{target}/weights")
    coll.append_documents(coll.new_documents(pack(weights).select("my_word")), store)
    return weights


def word_count_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Count space-separated tokens and write one ``[word:cnt]`` line each; returns word, cnt.

    The counts are checkpointed so the written lines and the returned rows
    come from one computation.
    """
    counts = checkpointed(word_count_tokens(spark, base))
    write_lines(counts, render(BRACKET, "word", "cnt"), out_dir or work_dir(spark, "word_count_export"))
    return counts
