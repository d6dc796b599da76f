"""Stop lists: exact, whole-term removal of listed words.

Entries are compared by exact code points, untrimmed and case-sensitive; a
corpus that is lower-cased first is therefore untouched by an upper-case
entry. Removal works on exploded term rows (a left anti join, broadcast when
the list is within the row limit) or inside per-line term arrays (a hash-set
filter from ``StopWordsRemover`` that keeps order and repeats).
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.text import read_lines
from .sidedata import BROADCAST_ROW_LIMIT, bounded_rows

# Largest stop list, in entries, held as an in-task hash set.
MAX_INLINE_STOPWORDS = 1_000_000


class StopList:
    """A distinct set of stop words held as a one-column table ``word``."""

    def __init__(self, words: DataFrame):
        self._raw = words.select(F.col(words.columns[0]).alias("word"))
        self.words = self._raw.distinct()
        self._inline: list[str] | None = None
        self._checked = False
        self._small: bool | None = None

    @classmethod
    def from_table(cls, df: DataFrame, entry_col: str = "entry") -> "StopList":
        return cls(df.select(F.col(entry_col).alias("word")).where(F.col("word").isNotNull()))

    @classmethod
    def from_text(cls, spark, path: str) -> "StopList":
        """A stop list read from text files, one entry per line, untrimmed."""
        return cls(read_lines(spark, path))

    @classmethod
    def from_words(cls, spark, words) -> "StopList":
        return cls(spark.createDataFrame([(w,) for w in words], "word STRING"))

    def inline_words(self) -> list[str] | None:
        """The words as a driver list when within the inline limit, else None."""
        if not self._checked:
            rows = bounded_rows(self.words, MAX_INLINE_STOPWORDS)
            self._inline = None if rows is None else sorted(r["word"] for r in rows)
            self._checked = True
        return self._inline

    def remove_rows(self, terms: DataFrame, word_col: str = "word") -> DataFrame:
        """Drop term rows whose word is listed (anti join on the word)."""
        side = self.words.withColumnRenamed("word", word_col)
        if self.is_small():
            side = F.broadcast(side)
        return terms.join(side, on=word_col, how="left_anti")

    def is_small(self) -> bool:
        """Whether the list is within the broadcast row limit.

        Counted on the raw entries, which bound the distinct words from above,
        and never past the limit, so the check reads at most limit + 1 rows.
        """
        if self._small is None:
            self._small = self._raw.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
        return self._small

    def remove_in_arrays(self, df: DataFrame, words_col: str, out_col: str,
                         order_key: str = "line_id") -> DataFrame:
        """Filter an ARRAY<STRING> column, keeping order and repeats of the rest.

        Beyond the inline limit, arrays are exploded, anti-joined and rebuilt
        per ``order_key`` row, which must be unique.
        """
        words = self.inline_words()
        if words is not None:
            remover = StopWordsRemover(inputCol=words_col, outputCol=out_col,
                                       stopWords=words, caseSensitive=True)
            return remover.transform(df)
        exploded = df.select(order_key, F.posexplode(words_col).alias("_p", "word"))
        kept = self.remove_rows(exploded, "word")
        rebuilt = (kept.groupBy(order_key)
                   .agg(F.array_sort(F.collect_list(F.struct("_p", "word"))).alias("_k"))
                   .select(order_key, F.transform("_k", lambda s: s["word"]).alias(out_col)))
        return (df.join(rebuilt, order_key, "left")
                .withColumn(out_col, F.coalesce(F.col(out_col), F.array().cast("array<string>"))))


__all__ = ["StopList"]
