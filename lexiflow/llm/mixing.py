"""Sampling a corpus to target weights of sources, languages and topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexiflow.llm.staging import small_side, staged

# The topic of a text is the first whose pattern it holds; all others are "general".
TOPICS = {
    "legal": "[Ll]icen[cs]e|[Cc]opyright|[Ww]arrant",
    "contact": "@|://",
    "markup": "[#$%&|<>]",
}


def topic_of(text: Column, topics: dict[str, str] | None = None) -> Column:
    """The first topic whose pattern the text holds, else ``general``."""
    out = F.when(F.lit(False), F.lit(""))
    for name, pattern in (TOPICS if topics is None else topics).items():
        out = out.when(text.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("general"))


def targets(cells: DataFrame, dim: str, total: float, temper: float, shares: dict[str, float] | None) -> DataFrame:
    """Tokens wanted of each category of ``dim``, ``total`` in all.

    ``shares`` gives the categories' relative weights (0 where it has none);
    without it a category weighs its token share to the power ``temper``. None
    is asked for more tokens than it has; what it lacks goes to the others in
    proportion.
    """
    table = cells.groupBy(dim).agg(F.sum("tokens").cast("double").alias("tokens"))
    if shares is None:
        table = table.withColumn("raw", F.pow("tokens", F.lit(temper)))
    else:
        given = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)) if shares else None
        table = table.withColumn("raw", F.lit(0.0) if given is None
                                 else F.coalesce(F.try_element_at(given, F.col(dim)), F.lit(0.0)).cast("double"))
    table = staged(table, "targets")
    scale = None
    while True:
        full = F.col("raw") * scale >= F.col("tokens") if scale is not None else F.lit(False)
        used, free = table.agg(F.sum(F.when(full, F.col("tokens")).otherwise(0.0)),
                               F.sum(F.when(full, 0.0).otherwise(F.col("raw")))).first()
        # Each pass fills more categories, which raises what is asked of the rest.
        now = max(0.0, total - (used or 0.0)) / free if free else scale or 0.0
        if scale is not None and now <= scale * (1 + 1e-9):
            return table.select(dim, F.least("tokens", F.col("raw") * scale).alias(f"want_{dim}"))
        scale = now


def raked(cells: DataFrame, dims: list[str], total: float, temper: float = 0.7,
          shares: dict[str, dict[str, float]] | None = None, *, tolerance: float = 1e-3,
          max_sweeps: int = 60) -> DataFrame:
    """Token weights per cell that add up to the targets of every dimension: the cell columns and ``weight``.

    Iterative proportional fitting: each sweep scales the cells of every category
    to its target, one dimension after the other, never above the tokens a cell
    holds. It ends when a block of sweeps moves no cell by more than
    ``tolerance`` of its tokens, or after ``max_sweeps``, where targets
    contradict each other (such as a language that only one small source has).
    """
    for dim in dims:
        cells = cells.join(small_side(staged(targets(cells, dim, total, temper, (shares or {}).get(dim)), "targets")), dim)
    cells = staged(cells.withColumn("weight", F.col("tokens").cast("double")), "cells")
    for _ in range(0, max_sweeps, 5):
        moved = cells.withColumn("before", F.col("weight"))
        for _ in range(5):
            for dim in dims:
                sums = F.sum("weight").over(W.partitionBy(dim))
                moved = moved.withColumn("weight", F.when(sums > 0, F.least(
                    F.col("tokens").cast("double"), F.col("weight") * F.col(f"want_{dim}") / sums)).otherwise(0.0))
        moved = staged(moved, "cells")
        change = moved.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.greatest("tokens", F.lit(1)))).first()[0]
        cells = moved.drop("before")
        if change is None or change <= tolerance:
            break
    return cells.select(*dims, "tokens", "weight")


def mixed_sample(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 lang_col: str = "lang", *, keep: float = 0.5, temper: float = 0.7,
                 shares: dict[str, dict[str, float]] | None = None, topics: dict[str, str] | None = None,
                 seed: int = 17) -> DataFrame:
    """Draw documents so that tokens meet target weights of source, language and topic.

    Returns the drawn rows as a struct ``doc`` with ``source``, ``lang``,
    ``topic``, ``n_tokens`` (words split on ASCII white space) and the
    ``probability`` with which the document was drawn. ``keep`` is the share of
    all tokens to draw; ``shares`` may fix the weights of the dimensions
    ``source``, ``lang`` and ``topic`` (see ``targets``).

    Drawing depends on the id and ``seed`` alone, so reruns agree and rows that
    share an id and a cell are drawn together. A null category counts as the
    empty string. Texts that are null or without words weigh nothing: they are drawn
    with the probability of their cell, and never where the cell has no words.
    """
    named = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
        topic_of(F.coalesce(F.col(text_col), F.lit("")), topics).alias("topic"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n_tokens"))
    dims = ["source", "lang", "topic"]
    cells = staged(named.groupBy(*dims).agg(F.sum("n_tokens").alias("tokens")), "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted = staged(raked(cells, dims, keep * total, temper, shares)
                    .select(*dims, F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
                            .alias("probability")), "cells")
    draw = F.pmod(F.xxhash64(F.col(f"doc.`{id_col}`"), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return named.join(small_side(fitted), dims).where(draw < F.col("probability"))
