"""Term operators: segment lines, drop tags and stop words, count words.

Two shapes are used. *Term rows* hold one row per term (``pos`` 1-based within
its line) and feed aggregations. *Term arrays* keep each line's terms in
order in one ``ARRAY<STRUCT<word, tag>>`` and feed order-sensitive operators
(clean text, bigrams, co-occurrence) without any regrouping shuffle.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.segment import extract_terms, tag_of, tagged, term_pattern, words_of
from .lexicon import Lexicon, words_by_join
from .stoplist import StopList


def _pattern(lexicon: Lexicon | None, punctuation: bool) -> str:
    return term_pattern(lexicon.regex if lexicon is not None else None, punctuation)


def term_words(text: Column, lexicon: Lexicon | None = None, punctuation: bool = True) -> Column:
    """ARRAY<STRING> of the lower-cased terms of ``text``."""
    return extract_terms(text, _pattern(lexicon, punctuation))


def word_rows(df: DataFrame, keep: Iterable[str], words: Column | str) -> DataFrame:
    """One row per element of an ARRAY<STRING>: ``keep`` columns and ``word``.

    A plain explode makes Spark filter on the array's size first, which computes
    the array up to three times. An outer one adds no such filter; the null
    row it gives for an empty array is dropped afterwards.
    """
    return df.select(*keep, F.explode_outer(words).alias("word")).where("word IS NOT NULL")


def with_words(lines: DataFrame, lexicon: Lexicon | None, punctuation: bool, out: str = "_w",
               text_col: str = "text", key: str = "line_id") -> DataFrame:
    """Add ``out``, the ARRAY<STRING> of each row's terms.

    A compiled lexicon (or none) is one regex pass; a table lexicon cuts Han
    runs by joins and regroups terms by ``key``, which must be unique.
    """
    if lexicon is None or lexicon.compiled:
        return lines.withColumn(out, term_words(F.col(text_col), lexicon, punctuation))
    return words_by_join(lines, text_col, lexicon, punctuation, key, out)


def segment_rows(lines: DataFrame, lexicon: Lexicon | None = None, punctuation: bool = True,
                 keep: Iterable[str] = ("line_id",), text_col: str = "text", key: str = "line_id") -> DataFrame:
    """One row per term: ``keep`` columns, ``pos`` (INT, 1-based), ``word``, ``tag``."""
    keep = list(keep)
    lines = with_words(lines, lexicon, punctuation, "_w", text_col, key)
    return (lines.select(*keep, F.posexplode_outer("_w").alias("_p", "word")).where("word IS NOT NULL")
            .select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "word",
                    tag_of(F.col("word")).alias("tag")))


def segment_arrays(lines: DataFrame, lexicon: Lexicon | None = None, punctuation: bool = True,
                   keep: Iterable[str] = ("line_id",), text_col: str = "text", key: str = "line_id") -> DataFrame:
    """One row per line: ``keep`` columns and ``terms`` ARRAY<STRUCT<word, tag>>."""
    keep = list(keep)
    lines = with_words(lines, lexicon, punctuation, "_w", text_col, key)
    return lines.select(*keep, tagged(F.col("_w")).alias("terms"))


def drop_tags(arrays: DataFrame, tags: Iterable[str] = ("w",), terms_col: str = "terms") -> DataFrame:
    """Remove terms whose tag is in ``tags``, keeping order and repeats of the rest."""
    tags = list(tags)
    return arrays.withColumn(terms_col, F.filter(terms_col, lambda t: ~t["tag"].isin(tags)))


def drop_stopwords(arrays: DataFrame, stop: StopList, terms_col: str = "terms",
                   key: str = "line_id") -> DataFrame:
    """Remove listed words from a term-array column, keeping order and repeats."""
    listed = arrays.withColumn("_w", words_of(F.col(terms_col)))
    kept = stop.remove_in_arrays(listed, "_w", "_k", order_key=key)
    return kept.withColumn(terms_col, tagged(F.col("_k"))).drop("_w", "_k")


def clean_text(arrays: DataFrame, terms_col: str = "terms", out_col: str = "clean") -> DataFrame:
    """Join the surviving words of each line with single spaces ('' when none)."""
    return arrays.withColumn(out_col, F.array_join(words_of(F.col(terms_col)), " ")).drop(terms_col)


def min_length(df: DataFrame, n: int = 2, word_col: str = "word") -> DataFrame:
    """Keep rows whose word has at least ``n`` code points."""
    return df.where(F.length(word_col) >= n)


def word_count(terms: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences per word: ``word``, ``cnt`` BIGINT (partial, then final aggregate)."""
    return terms.groupBy(word_col).agg(F.count(F.lit(1)).alias("cnt"))


def marked_rows(arrays: DataFrame, keep: Iterable[str], words_col: str = "words") -> DataFrame:
    """One row per word of each array: ``keep``, ``word`` and ``first``, 1 once per distinct word of the array, else 0.

    Summing ``first`` counts the arrays that hold a word, and counting rows its
    occurrences, both in one aggregate per word.
    """
    keep = list(keep)
    ordered = arrays.select(*keep, F.array_sort(words_col).alias("_s"))
    placed = F.transform("_s", lambda w, i: F.struct(
        w.alias("word"), F.when(F.get("_s", i - 1) == w, 0).otherwise(1).alias("first")))
    return ordered.select(*keep, F.inline_outer(placed)).where("word IS NOT NULL")


def cloud_term_rows(lines: DataFrame, stop: StopList, lexicon: Lexicon | None = None,
                    min_len: int | None = 2, keep: Iterable[str] = ("line_id",),
                    text_col: str = "text", key: str = "line_id") -> DataFrame:
    """Rows of cloud terms: no punctuation, no stop words, at least ``min_len`` code points.

    Returns ``keep`` columns and ``word``. Punctuation is left out by the regex
    itself, the length test runs before the stop-list anti join to shrink its
    input, and nothing here needs a shuffle.
    """
    keep = list(keep)
    lines = with_words(lines, lexicon, False, "_w", text_col, key)
    rows = word_rows(lines, keep, "_w")
    if min_len:
        rows = min_length(rows, min_len)
    return stop.remove_rows(rows)


def cloud_term_arrays(lines: DataFrame, stop: StopList, lexicon: Lexicon | None = None,
                      min_len: int | None = 2, keep: Iterable[str] = ("line_id",),
                      key: str = "line_id", text_col: str = "text") -> DataFrame:
    """Per line, the ordered ARRAY<STRING> ``words`` of its cloud terms."""
    keep = list(keep)
    if key not in keep:
        keep = [key] + keep
    df = with_words(lines, lexicon, False, "_w", text_col, key).select(*keep, "_w")
    df = stop.remove_in_arrays(df, "_w", "words", order_key=key).drop("_w")
    if min_len:
        df = df.withColumn("words", F.filter("words", lambda w: F.length(w) >= min_len))
    return df
