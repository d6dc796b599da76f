"""Dictionary segmentation by the most likely cut of a whole run.

Every dictionary word found in a run of Han characters is an edge of a lattice,
and so is every single character. A word costs more the rarer the dictionary says
it is, and the cut with the least total cost is taken. This mends cuts that
longest-word-first matching gets wrong, where a long word takes a character that the next word needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.segment import tag_of, term_pattern
from ..session import checkpointed


def word_costs(entries: DataFrame, word_col: str = "word", freq_col: str = "freq") -> tuple[DataFrame, int]:
    """The cost of every dictionary word (word, cost), and that of a character outside the dictionary.

    A word's frequency is the greatest among its entries, at least 1. Its cost is
    1000 times the natural logarithm of all frequencies' sum over its own, rounded half-up.
    """
    words = (entries.where(F.col(word_col).isNotNull()).groupBy(F.col(word_col).alias("word"))
             .agg(F.greatest(F.max(freq_col), F.lit(1)).cast("bigint").alias("f")))
    total = max(1, words.agg(F.sum("f")).first()[0] or 0)

    def cost(freq):
        return F.round(1000 * F.log(F.lit(float(total)) / freq)).cast("bigint")

    unknown = entries.sparkSession.range(1).select(cost(F.lit(1.0))).first()[0]
    return words.select("word", cost(F.col("f")).alias("cost")), unknown


def cheapest_cut(run: str, words: list[list[int]], unknown: int) -> list[str]:
    """Cut a run along the cheapest way through its lattice.

    ``words`` holds start, length and cost of each dictionary word in the run.
    Between equal costs fewer terms win, then the longer term where two cuts first differ.
    """
    edges: dict[int, list[tuple[int, int]]] = {}
    for start, size, cost in words:
        edges.setdefault(start, []).append((size, cost))
    best = [(0, 0, 0)] * (len(run) + 1)
    for i in range(len(run) - 1, -1, -1):
        best[i] = min((cost + best[i + size][0], 1 + best[i + size][1], -size)
                      for size, cost in [(1, unknown), *edges.get(i, ())])
    cuts, at = [], 0
    while at < len(run):
        cuts.append(run[at: at - best[at][2]])
        at -= best[at][2]
    return cuts


def cut_line(pieces: list[str], runs: list[bool], found: list[int], unknown: int) -> list[str]:
    """The terms of a line: its ``pieces`` in order, those that are ``runs`` cut along their cheapest way.

    ``found`` holds piece, start, length and cost of each dictionary word in the line, one after another.
    """
    words: dict[int, list[list[int]]] = {}
    for piece, *word in batched(found, 4):
        words.setdefault(piece, []).append(word)
    terms = []
    for at, (piece, run) in enumerate(zip(pieces, runs, strict=True)):
        terms += cheapest_cut(piece, words.get(at, []), unknown) if run else [piece]
    return terms


def _lists(column: pa.ListArray) -> Iterator[list]:
    """The lists of a column, empty for null. All values are converted at once, which is much faster than list by list."""
    values = iter(column.flatten().to_numpy(zero_copy_only=False).tolist())
    return (list(islice(values, size or 0)) for size in column.value_lengths().to_pylist())


def best_cuts(lines: DataFrame, costs: DataFrame, unknown: int) -> DataFrame:
    """Cut the Han runs of every line: the columns of ``lines``, with ``pieces`` replaced by ``words`` ARRAY<STRING>.

    ``lines`` has a unique ``row`` and the line's ``pieces``, Han runs being whole. The words of
    a line are found by a join with the dictionary, which may have any size.
    """
    def is_run(piece):
        return piece.rlike(r"^\p{IsHan}{2,}")

    longest = costs.agg(F.max(F.length("word"))).first()[0] or 1
    runs = lines.select("row", F.posexplode("pieces").alias("piece", "run")).where(is_run(F.col("run")))
    windows = F.transform(F.sequence(F.lit(1), F.length("run")), lambda i: F.col("run").substr(i, F.lit(longest)))
    starts = runs.select("row", "piece", F.posexplode(windows).alias("start", "window"))
    parts = starts.select("row", "piece", "start", "window", F.explode(F.sequence(F.lit(1), F.length("window"))).alias("size"))
    found = (parts.select("row", "piece", "start", "size", F.col("window").substr(F.lit(1), F.col("size")).alias("word"))
             .join(costs, "word").groupBy("row").agg(F.flatten(F.collect_list(F.array("piece", "start", "size", "cost"))).alias("found")))

    @F.arrow_udf("array<string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([cut_line(*line, unknown) for line in zip(*map(_lists, batch), strict=True)], pa.list_(pa.string()))

    return (lines.join(found, "row", "left").withColumn("words", cut("pieces", F.transform("pieces", is_run), "found"))
            .drop("pieces", "found"))


def best_path_rows(lines: DataFrame, entries: DataFrame, text_col: str = "text", key: str = "line_id") -> DataFrame:
    """Terms of every line, Han runs cut along the cheapest path: ``key``, pos (INT, 1-based), word, tag.

    Lines stay whole until they are cut, so no term is moved on its own. ``key`` need not be unique.
    """
    costs, unknown = word_costs(entries)
    pattern = term_pattern(r"\p{IsHan}+")
    pieces = checkpointed(lines.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.regexp_extract_all(
        F.lower(text_col), F.lit(pattern), F.lit(0)).alias("pieces")).where(F.size("pieces") > 0))
    return (best_cuts(pieces, costs, unknown).select("key", F.posexplode_outer("words").alias("at", "word"))
            .select(F.col("key").alias(key), (F.col("at") + 1).cast("int").alias("pos"), "word", tag_of(F.col("word")).alias("tag")))
