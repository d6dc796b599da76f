"""Vector and character expressions: cosine of integer vectors, code points to characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cosine(a: Column, b: Column, scale: int = 10) -> Column:
    """dot(a, b) / (|a| |b|) in double precision, rounded half-up to ``scale`` places.

    One pass over the paired elements accumulates the dot product and both
    squared norms. Null when either vector is null, the lengths differ, an
    element is null or a norm is zero (which covers empty vectors).
    """
    start = F.struct(F.lit(0.0).alias("d"), F.lit(0.0).alias("a"), F.lit(0.0).alias("b"))
    pairs = F.zip_with(a, b, lambda x, y: F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))
    sums = F.aggregate(
        pairs, start,
        lambda acc, p: F.struct((acc["d"] + p["x"] * p["y"]).alias("d"), (acc["a"] + p["x"] * p["x"]).alias("a"),
                                (acc["b"] + p["y"] * p["y"]).alias("b")),
        lambda acc: F.when((acc["a"] > 0) & (acc["b"] > 0),
                           F.round(acc["d"] / (F.sqrt(acc["a"]) * F.sqrt(acc["b"])), scale)))
    bad = (a.isNull() | b.isNull() | (F.size(a) != F.size(b))
           | F.exists(a, lambda x: x.isNull()) | F.exists(b, lambda x: x.isNull()))
    return F.when(~bad, sums)


def char_from_code(code: Column) -> Column:
    """The one-character string with UTF-16 code ``code mod 65536``; null for surrogates."""
    unit = F.pmod(code, F.lit(65536))
    text = F.decode(F.unhex(F.lpad(F.hex(unit), 4, "0")), "UTF-16BE")
    return F.when((unit >= 0xD800) & (unit <= 0xDFFF), F.lit(None).cast("string")).otherwise(text)
