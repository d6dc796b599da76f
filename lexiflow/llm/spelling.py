"""Spelling variants: words one edit apart, found through sorted permuterm rotations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexiflow.llm.folding import ascii_lower
from lexiflow.llm.staging import staged

WORD = "[A-Za-zÀ-ÿ]+"
# Marks the end of a word in its rotations; no word holds it.
_END = "$"


def ranked_words(docs: DataFrame, text_col: str, min_length: int, min_count: int) -> DataFrame:
    """Words of the corpus with their count and ``place``, which rises with falling count, then with the word."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(WORD), F.lit(0))
    counts = (docs.select(F.explode(runs).alias("word")).where(F.length("word") >= min_length)
              .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    return staged(counts.orderBy(F.desc("n"), "word").withColumn("place", F.monotonically_increasing_id()), "words")


def rotations(words: DataFrame) -> DataFrame:
    """Rotations of the end-marked words, whole and without their last letter: rotation, place, whole, doubled.

    Turning ``word$`` so that one letter comes last makes the rest of the
    rotation a prefix that skips this letter. Words that share such a prefix differ
    in the skipped letter alone. Where the prefix is itself a whole rotation of
    another word, that word lacks the letter. ``doubled`` marks a skipped letter equal to
    the one before it: skipping either gives the same shorter word.
    """
    at, word = F.col("at"), F.col("word")
    turned = words.select("place", "word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    tail = F.substring(word, at + 1, F.length(word))
    whole = turned.select(F.concat(tail, F.lit(_END), F.substring(word, F.lit(1), at)).alias("rotation"), "place",
                          F.lit(True).alias("whole"), F.lit(False).alias("doubled"))
    skipped = turned.where("at > 0").select(
        F.concat(tail, F.lit(_END), F.substring(word, F.lit(1), at - 1)).alias("rotation"), "place",
        F.lit(False).alias("whole"),
        ((at > 1) & (F.substring(word, at, F.lit(1)) == F.substring(word, at - 1, F.lit(1)))).alias("doubled"))
    return whole.unionByName(skipped)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words, how many it has and the first of them: place, n_near, near.

    Rotations are brought together and sorted, and each run of equal ones is
    scanned once. A run holds one word per letter at most, whatever the
    corpus, and gives one row per word rather than one per pair.
    """
    group = W.partitionBy("rotation")
    ordered = group.orderBy("place").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    skipped, single = ~F.col("whole"), ~F.col("whole") & ~F.col("doubled")
    run = rotations(words).select(
        "place", "whole", "doubled", F.count("*").over(group).alias("size"),
        F.sum(skipped.cast("int")).over(group).alias("skipped"), F.sum(single.cast("int")).over(group).alias("single"),
        F.first("place").over(ordered).alias("first"), F.nth_value("place", 2).over(ordered).alias("second"))
    # A letter doubled in the longer word joins two words in several runs; only one of them counts.
    shorter = ((F.col("size") > F.col("skipped")) & ~F.col("doubled")).cast("int")
    others = F.when(F.col("whole"), F.col("single")).otherwise(F.col("skipped") - 1 + shorter)
    other = F.when(F.col("place") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return run.where("size > 1").groupBy("place").agg(F.sum(others).alias("n_near"), F.min(other).alias("near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the end of its chain: place, root.

    Every round doubles the length of the steps. Counts rise along a chain, so there are no circles.
    """
    steps = staged(forms.select("place", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("place").alias("root"), F.col("root").alias("next"))
        moved = staged(steps.join(onward, "root", "left"), "forms")
        steps = moved.select("place", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, text_col: str = "text", *, min_length: int = 6, min_count: int = 5,
                      ratio: float = 5) -> DataFrame:
    """Group the words of a corpus with their usual spelling: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters, A-Z lower-cased, with at least
    ``min_length`` letters and ``min_count`` occurrences (``n``). Two are near when one inserted,
    deleted or replaced letter turns one into the other. A word's ``form`` is the
    most frequent near word (between equals the first in code-point order) if it
    occurs at least ``ratio`` (above 1) times as often, else null; ``root`` is where following
    the forms ends, the word itself without one.

    Null and empty texts have no words. The work for one word grows with the
    square of its length. Other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in circles")
    words = ranked_words(docs, text_col, min_length, min_count)
    named = words.select(F.col("place").alias("near"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = staged(near_words(words).join(named, "near"), "near")
    usual = found.join(words.select("place", "n"), "place").where(F.col("form_n") >= ratio * F.col("n"))
    roots = last_forms(usual.select("place", F.col("near").alias("form")))
    ends = roots.join(words.select(F.col("place").alias("root"), F.col("word").alias("root_word")), "root").drop("root")
    has = F.col("root_word").isNotNull()
    return (words.join(found, "place", "left").join(ends, "place", "left")
            .select("word", F.when(has, F.col("form")).alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has, F.col("form_n")).alias("form_n")))
