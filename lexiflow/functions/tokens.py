"""Space tokenisation with the rules of Java's ``String.split(" ")``.

An empty line gives one empty token, a line of ASCII spaces gives none, and
otherwise trailing spaces are dropped and every single space cuts, so leading
and inner empty tokens are kept. Only U+0020 separates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_split(text: Column) -> Column:
    """ARRAY<STRING> of the space-separated tokens of ``text``."""
    trimmed = F.regexp_replace(text, " +\\z", "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
