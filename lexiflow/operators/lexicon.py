"""Segmentation lexicons compiled into a trie-shaped regular expression.

Forward maximum matching takes, at each position of a Han run, the longest
lexicon word that starts there, else one character. A regex alternation whose
branches form a trie does exactly this inside Java's backtracking matcher: each
branch prefers its longer continuation (greedy optional groups) and falls back
to a shorter word only where one ends, and sibling branches start with
different characters. Java tries alternatives one at a time, so wide
alternations are split into a balanced tree guarded by first-character range
lookaheads; a position then costs O(log branches + longest word) steps. The
whole segmentation stays one ``regexp_extract_all`` call, with no Python in the
data path.

Only words made entirely of Han characters can match inside a Han run, and
one-character words change nothing (the fallback is one character), so the
compiled pattern holds words of two or more Han characters. The lexicon is
collected to the driver behind a row limit; the pattern travels with the plan.

A lexicon beyond that limit stays a distributed table and Han runs are cut by
joins instead (``cut_runs``): every distinct run's candidate substrings are
semi-joined with the words, the longest match per start is kept, and a fold
over the run's positions applies forward maximum matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.segment import term_pattern
from .sidedata import bounded_rows

# Largest number of multi-character Han words compiled into one pattern.
MAX_LEXICON_WORDS = 400_000

# Alternations with more branches than this are split by first character.
_FANOUT = 32

_END = ""


def _cp(ch: str) -> str:
    return "\\x{%x}" % ord(ch)


def _alternation(branches: list[tuple[str, str]]) -> str:
    """Alternation of (first character, branch regex) pairs sorted by character."""
    if len(branches) <= _FANOUT:
        return "|".join(b for _, b in branches)
    mid = len(branches) // 2
    halves = []
    for part in (branches[:mid], branches[mid:]):
        lo, hi = part[0][0], part[-1][0]
        guard = "(?=[" + _cp(lo) + ("-" + _cp(hi) if hi != lo else "") + "])"
        halves.append(guard + "(?:" + _alternation(part) + ")")
    return "|".join(halves)


def _branch(ch: str, node: dict) -> str:
    children = sorted(k for k in node if k != _END)
    if not children:
        return ch
    alts = [(c, _branch(c, node[c])) for c in children]
    if _END in node:
        return ch + "(?:" + _alternation(alts) + ")?"
    if len(alts) == 1:
        return ch + alts[0][1]
    return ch + "(?:" + _alternation(alts) + ")"


def trie_regex(words) -> str | None:
    """Regex matching, at a position, the longest of ``words`` starting there.

    ``words`` must be Han-only strings, which carry no regex metacharacters.
    Returns None when no word has two or more characters.
    """
    root: dict = {}
    for w in words:
        if len(w) < 2:
            continue
        node = root
        for ch in w:
            node = node.setdefault(ch, {})
        node[_END] = True
    if not root:
        return None
    branches = [(c, _branch(c, root[c])) for c in sorted(root)]
    return "(?=\\p{IsHan})(?:" + _alternation(branches) + ")"


class Lexicon:
    """A dictionary for forward-maximum-matching segmentation of Han runs.

    ``regex`` is the compiled trie pattern, or None for a lexicon kept as a
    distributed table (``table``, with ``max_len`` its longest word).
    """

    def __init__(self, words=None, table: DataFrame | None = None, max_len: int = 0):
        self.words = sorted(set(words)) if words is not None else None
        self.regex = trie_regex(self.words) if words is not None else None
        self.table = table
        self.max_len = max_len

    @property
    def compiled(self) -> bool:
        return self.table is None

    @classmethod
    def from_table(cls, df: DataFrame, word_col: str = "word",
                   max_words: int = MAX_LEXICON_WORDS) -> "Lexicon":
        """Build from a table of entries, values taken exactly as stored.

        An entry with a leading space or any non-Han character can never match
        inside a Han run and is left out; tags and frequencies are ignored.
        Up to ``max_words`` usable words are compiled into a pattern; a larger
        lexicon is kept as a table and cut by joins.
        """
        usable = (df.select(F.col(word_col).alias("word"))
                  .where(F.col("word").rlike(r"^\p{IsHan}{2,}\z"))
                  .distinct())
        rows = bounded_rows(usable, max_words)
        if rows is not None:
            return cls(r["word"] for r in rows)
        longest = usable.agg(F.max(F.length("word"))).first()[0] or 0
        return cls(table=usable, max_len=int(longest))

    @classmethod
    def empty(cls) -> "Lexicon":
        return cls([])


def cut_runs(runs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Cut distinct Han runs (column ``run``) by forward maximum matching: run, cuts ARRAY<STRING>."""
    long = runs.where(F.length("run") >= 2)
    starts = long.select("run", F.explode(F.sequence(F.lit(1), F.length("run") - 1)).alias("i"))
    cands = starts.select("run", "i", F.explode(F.sequence(
        F.lit(2), F.least(F.lit(max(lexicon.max_len, 2)), F.length("run") - F.col("i") + 1))).alias("n"))
    cands = cands.withColumn("word", F.col("run").substr(F.col("i"), F.col("n")))
    hits = cands.join(lexicon.table, "word", "left_semi")
    longest = hits.groupBy("run", "i").agg(F.max("n").alias("n"))
    matches = longest.groupBy("run").agg(F.map_from_entries(F.collect_list(F.struct("i", "n"))).alias("m"))
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("cuts"))

    def step(acc, p):
        size = F.coalesce(F.try_element_at(F.col("m"), p), F.lit(1))
        taken = F.struct((p + size).alias("next"),
                         F.concat(acc["cuts"], F.array(F.col("run").substr(p, size))).alias("cuts"))
        return F.when(p == acc["next"], taken).otherwise(acc)

    folded = F.aggregate(F.sequence(F.lit(1), F.length("run")), start, step, lambda acc: acc["cuts"])
    return runs.join(matches, "run", "left").select("run", folded.alias("cuts"))


def words_by_join(df: DataFrame, text_col: str, lexicon: Lexicon, punctuation: bool, key: str,
                  out: str) -> DataFrame:
    """Add ``out``, each row's terms with Han runs cut by a table lexicon.

    ``key`` must identify rows uniquely: terms are regrouped by it. Each
    distinct run is cut once, however often it repeats.
    """
    pattern = term_pattern(r"\p{IsHan}{2,}", punctuation)
    pieces = df.select(key, F.posexplode(F.regexp_extract_all(F.lower(text_col), F.lit(pattern), F.lit(0)))
                       .alias("_tp", "run"))
    runs = pieces.where(F.length("run") >= 2).where(F.col("run").rlike(r"^\p{IsHan}")).select("run").distinct()
    cut = cut_runs(runs, lexicon)
    joined = pieces.join(cut, "run", "left").select(key, "_tp", F.coalesce("cuts", F.array("run")).alias("_c"))
    regrouped = (joined.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_tp", "_c"))).alias("_s"))
                 .select(key, F.flatten(F.transform("_s", lambda s: s["_c"])).alias(out)))
    return (df.join(regrouped, key, "left")
            .withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>"))))
