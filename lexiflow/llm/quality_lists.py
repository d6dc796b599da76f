"""Quality filtering by decision lists learned from labelled text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.llm.words import WordHasher, mix, text_bytes, text_slices, window_places, windows

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals"]

# What rules may test, as SQL over the statistics. A text without words has none of them (null).
FEATURES = {
    "chars_per_word": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "distinct_words": "try_divide(n_distinct_words, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
}


class Test(NamedTuple):
    """A feature compared with a threshold: ``above`` means feature >= threshold, else feature < threshold."""

    feature: str
    above: bool
    threshold: float


Rule = tuple[Test, ...]


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), edges))


def _own(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Values made different between texts, so that one sort finds the repeats inside each text."""
    return mix(values + np.repeat(mix(np.arange(1, len(edges), dtype=np.uint64)), np.diff(edges)))


def _distinct(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    _, at = np.unique(_own(values, edges), return_index=True)
    return np.diff(np.searchsorted(np.sort(at), edges))


def text_statistics(texts: pa.Array, words: WordHasher, lines: WordHasher) -> dict[str, np.ndarray]:
    """The columns of ``STATS`` for an array of texts."""
    hashes, first, starts, data = words.spans(texts)
    _, edges = text_bytes(texts)
    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True
    letter = words.inside & ((np.arange(256) & 0xC0) != 0x80)
    line_hashes, line_first, line_starts, _ = lines.spans(texts)
    filled = np.diff(np.searchsorted(starts, np.append(line_starts, len(data)))) > 0
    line_first = np.concatenate([[0], np.cumsum(filled)])[line_first]
    runs, run_first = windows(hashes, first, 3)
    _, same, counts = np.unique(_own(runs, run_first), return_inverse=True, return_counts=True)
    again = window_places(first, 3)[0][counts[same] > 1]
    repeated = np.zeros(len(hashes) + 2, bool)
    for k in range(3):
        repeated[again + k] = True
    return {
        "n_words": np.diff(first),
        "word_chars": _per_text(letter[data], edges),
        "n_symbols": _per_text(symbol[data], edges),
        "n_dup_lines": np.diff(line_first) - _distinct(line_hashes[filled], line_first),
        "n_repeat_words": _per_text(repeated[: len(hashes)], first),
        "n_distinct_words": _distinct(hashes, first),
        "n_capitals": _per_text((data >= 0x41) & (data <= 0x5A), edges),
    }


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row as a struct ``doc`` beside the statistics of its whole text (``STATS``, all long).

    Words are split on ASCII white space. ``word_chars`` counts code points in
    words, ``n_symbols`` the characters #*$%&|<>, ``n_dup_lines`` lines with a
    word that equal an earlier line, ``n_repeat_words`` words in three-word
    runs found twice or more, ``n_capitals`` the letters A-Z. A null text
    counts as empty; all its statistics are 0.
    """

    @F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATS]))
    def statistics(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, lines = WordHasher(fold_case=False), WordHasher(b"\n", fold_case=False)
        for texts in text_slices(arrays):
            stats = text_statistics(texts, words, lines)
            yield pa.StructArray.from_arrays([pa.array(stats[name].astype(np.int64)) for name in STATS], STATS)

    # Only the text goes to Python. Marked nondeterministic so that filters on the statistics don't run it again.
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                       statistics.asNondeterministic()(F.col(text_col).cast("string")).alias("stats")).select("doc", "stats.*")


def _covers(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(rows.values()))), bool)
    for test in rule:
        values = rows[test.feature]
        out &= values >= test.threshold if test.above else values < test.threshold
    return out


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, cuts: int) -> Rule:
    """Add the test with the highest information gain until no good row is covered or none gains."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while inside[~bad].any():
        hits, misses = inside[bad].sum(), inside[~bad].sum()
        best, best_gain = None, 1e-9
        for name, values in rows.items():
            own = values[inside]
            # Thresholds lie halfway between neighbouring values.
            values_met = np.unique(own)
            at = np.searchsorted(values_met, np.unique(np.quantile(own, np.linspace(0, 1, cuts), method="nearest")))
            for threshold in (values_met[at[at > 0]] + values_met[at[at > 0] - 1]) / 2:
                for above in (True, False):
                    chosen = own >= threshold if above else own < threshold
                    p, n = (chosen & bad[inside]).sum(), (chosen & ~bad[inside]).sum()
                    if p and p + n < len(own):
                        gain = p * (np.log2(p / (p + n)) - np.log2(hits / (hits + misses)))
                        if gain > best_gain:
                            best, best_gain = Test(name, above, float(threshold)), gain
        if best is None:
            break
        rule += (best,)
        inside &= _covers((best,), rows)
    return rule


def _prune(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float, int]:
    """The beginning of the rule with the best balance on held-back rows, its precision and its hits there."""
    best = ((), 0.0, 0)
    score = 0.0
    for size in range(1, len(rule) + 1):
        inside = _covers(rule[:size], rows)
        p, n = int((inside & bad).sum()), int((inside & ~bad).sum())
        if p and (p - n) / (p + n) > score:
            best, score = (rule[:size], p / (p + n), p), (p - n) / (p + n)
    return best


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, *, precision: float = 0.95, cuts: int = 48,
                seed: int = 7) -> list[Rule]:
    """Ordered conjunctions that mark bad rows, by sequential covering.

    Each round grows a rule on two thirds of the rows that no rule covers yet,
    prunes it on the rest, keeps it if its precision there reaches
    ``precision`` and removes what it covers; it ends when no such rule is found.
    Without bad or good rows there are no rules.
    """
    rules: list[Rule] = []
    rng = np.random.default_rng(seed)
    while bad.sum() >= 3 and (~bad).any():
        grow = rng.random(len(bad)) < 2 / 3
        rule = _grow({k: v[grow] for k, v in rows.items()}, bad[grow], cuts) if bad[grow].any() else ()
        rule, found, hits = _prune(rule, {k: v[~grow] for k, v in rows.items()}, bad[~grow])
        if not hits or found < precision:
            break
        rules.append(rule)
        left = ~_covers(rule, rows)
        rows, bad = {k: v[left] for k, v in rows.items()}, bad[left]
    return rules


def rejects(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression over the columns of ``STATS``: true for bad rows."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        tests = F.lit(True)
        for test in rule:
            value = F.expr(FEATURES[test.feature])
            tests = tests & (value >= test.threshold if test.above else value < test.threshold)
        verdict = verdict.when(tests, F.lit(True))
    return verdict.otherwise(F.lit(False))


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", max_rows: int = 20_000) -> list[Rule]:
    """Learn rules from labelled documents, 0 meaning bad.

    The sample is bounded: of more than ``max_rows`` labels those with the
    lowest hash of the id are used, whatever the size of the corpus. Labels that are null or
    whose id is null are left out, as are texts without words.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
              .groupBy("id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    stats = with_statistics(texts.join(F.broadcast(chosen), "id")).where("n_words > 0")
    table = stats.select(F.col("doc.label").alias("label"), F.col("doc.id").alias("id"),
                         *(F.expr(sql).alias(name) for name, sql in FEATURES.items())).toPandas().sort_values("id")
    return learn_rules({name: table[name].to_numpy(float) for name in FEATURES}, table["label"].to_numpy() == 0)


def judged(docs: DataFrame, rules: list[Rule], text_col: str = "text", *, min_words: int = 50,
           repeat_percent: int = 50) -> DataFrame:
    """``with_statistics`` plus ``base_failed`` and ``kept``.

    A text fails the base test with fewer than ``min_words`` words, or with over
    ``repeat_percent`` of its words in repeated three-word runs. The others are
    kept unless a rule rejects them.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    return (with_statistics(docs, text_col).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~rejects(rules)))
