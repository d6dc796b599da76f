"""Segmentation of mixed-script text into character-class terms.

Lines are lower-cased with Spark's ``lower`` and cut left to right by one
Java regular expression. At each position the first alternative that applies
wins:

* one Han-script character (tag ``han``), including characters beyond the BMP;
* a maximal run of non-Han letters, Unicode category L (tag ``alpha``);
* a maximal run of numeric characters, category N (tag ``num``);
* any other single character that is neither whitespace nor a separator,
  category Z (tag ``w``, punctuation and symbols).

Whitespace and separators are never terms. With a lexicon, the Han alternative
is preceded by a trie-shaped alternation of the lexicon's words, so a Han run
is cut by forward maximum matching in the same regex pass (see
``lexiflow.operators.lexicon``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HAN_CHAR = r"\p{IsHan}"
ALPHA_RUN = r"[\p{L}&&[^\p{IsHan}]]+"
NUM_RUN = r"\p{N}+"
OTHER_CHAR = r"[^\s\p{Z}]"

TAGS = ("han", "alpha", "num", "w")
PUNCTUATION_TAG = "w"


def term_pattern(lexicon_regex: str | None = None, punctuation: bool = True) -> str:
    """The segmentation regex, optionally with a lexicon alternation first.

    Leaving punctuation out yields exactly the non-punctuation terms, since no
    other alternative can start on a punctuation character.
    """
    parts = []
    if lexicon_regex:
        parts.append(lexicon_regex)
    parts += [HAN_CHAR, ALPHA_RUN, NUM_RUN]
    if punctuation:
        parts.append(OTHER_CHAR)
    return "|".join(parts)


def extract_terms(text: Column, pattern: str, lower: bool = True) -> Column:
    """ARRAY<STRING> of the terms of ``text`` in order."""
    src = F.lower(text) if lower else text
    return F.regexp_extract_all(src, F.lit(pattern), F.lit(0))


def tag_of(word: Column) -> Column:
    """Character-class tag of a term, decided by its first character."""
    return (F.when(word.rlike(r"^\p{IsHan}"), F.lit("han"))
            .when(word.rlike(r"^\p{L}"), F.lit("alpha"))
            .when(word.rlike(r"^\p{N}"), F.lit("num"))
            .otherwise(F.lit("w")))


def tagged(words: Column) -> Column:
    """ARRAY<STRUCT<word, tag>> from an array of terms."""
    return F.transform(words, lambda w: F.struct(w.alias("word"), tag_of(w).alias("tag")))


def words_of(terms: Column) -> Column:
    """ARRAY<STRING> of the words of an array of tagged terms."""
    return F.transform(terms, lambda t: t["word"])
