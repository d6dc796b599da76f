"""Corpus jobs over ``title_lines``: segmentation views, counts and rankings.

*Cloud terms* are the terms a word cloud shows: terms cut with the
dictionary, without punctuation, without stop words and at least two code
points long. Every job below is one Spark plan over the whole corpus; the
``*_SQL`` constants state some of the same results in DuckDB SQL over tables
registered under their own names and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.normalize import nfkc
from ..functions.segment import extract_terms, term_pattern
from ..functions.timeparts import utc_day
from ..functions.tokens import java_split
from ..operators import ranking, terms
from ..operators.sidedata import broadcast_if_small
from ..operators.graph import textrank
from ..operators.lattice import best_path_rows
from ..operators.similarity import block_cosine
from ..operators.stoplist import StopList
from ..session import checkpointed
from ..sources.tables import table
from ..sources.text import read_lines, stopwords_from_table
from . import inputs

# Blank lines: nothing but whitespace and separators.
BLANK_LINE = r"^[\s\p{Z}]*\z"

# DuckDB forms of the segmentation regex, with and without punctuation.
DUCKDB_TERMS = r"\p{Han}|[^\P{L}\p{Han}]+|\p{N}+|[^\s\p{Z}]"
DUCKDB_WORDS = r"\p{Han}|[^\P{L}\p{Han}]+|\p{N}+"


def _cloud_rows(spark: SparkSession, base: str, keep=("line_id",)) -> DataFrame:
    return terms.cloud_term_rows(inputs.corpus(spark, base), inputs.stop_list(spark, base),
                                 inputs.lexicon(spark, base), min_len=2, keep=keep)


def _corpus_files(spark: SparkSession, base: str) -> int:
    """Number of distinct source files: the document count of the IDF."""
    return inputs.corpus(spark, base).select("source_file").distinct().count()


# ---------------------------------------------------------------- segmentation

def segment(spark: SparkSession, base: str) -> DataFrame:
    """Terms of every line without a dictionary: line_id, pos, word, tag."""
    return terms.segment_rows(inputs.corpus(spark, base))


def segment_with_lexicon(spark: SparkSession, base: str) -> DataFrame:
    """Terms of every line, Han runs cut by the dictionary: line_id, pos, word, tag."""
    return terms.segment_rows(inputs.corpus(spark, base), inputs.lexicon(spark, base))


def segment_best_path(spark: SparkSession, base: str) -> DataFrame:
    """Terms of every line, Han runs cut by the most likely path through the dictionary: line_id, pos, word, tag."""
    return best_path_rows(inputs.corpus(spark, base), table(spark, base, "lexicon_entries"))


def split_words(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every line split on single ASCII spaces: line_id, pos, word."""
    lines = inputs.corpus(spark, base)
    return (lines.select("line_id", F.posexplode_outer(java_split(F.col("text"))).alias("_p", "word"))
            .where("word IS NOT NULL")
            .select("line_id", (F.col("_p") + 1).cast("int").alias("pos"), "word"))


def drop_tags(spark: SparkSession, base: str, tags=("w",)) -> DataFrame:
    """Each line's terms without the given tags: line_id, terms."""
    return terms.drop_tags(terms.segment_arrays(inputs.corpus(spark, base)), tags)


def drop_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Each line's terms without stop words: line_id, terms."""
    arrays = terms.segment_arrays(inputs.corpus(spark, base))
    return terms.drop_stopwords(arrays, inputs.stop_list(spark, base))


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Each line rebuilt from its words without punctuation and stop words: line_id, clean."""
    arrays = terms.segment_arrays(inputs.corpus(spark, base), punctuation=False)
    kept = terms.drop_stopwords(arrays, inputs.stop_list(spark, base))
    return terms.clean_text(kept)


READ_STOPWORDS_SQL = "SELECT DISTINCT entry AS word FROM stop_entries"


def read_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stop-list entries, exact and untrimmed: word."""
    return stopwords_from_table(table(spark, base, "stop_entries"))


# ---------------------------------------------------------------- counts

def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every term over the corpus: word, cnt."""
    lines = inputs.corpus(spark, base)
    words = terms.word_rows(lines, (), terms.term_words(F.col("text")))
    return terms.word_count(words)


def min_length(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Word counts of words with at least ``n`` code points: word, cnt."""
    return terms.min_length(word_count(spark, base), n)


def sort_by_count(spark: SparkSession, base: str) -> DataFrame:
    """Every word count with its gap-free place by count, then word: word, cnt, pos."""
    return ranking.global_positions(word_count(spark, base), ranking.by_count())


def top_k(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The first ``k`` places of ``sort_by_count``: word, cnt, pos."""
    return ranking.with_rank_in_top_k(word_count(spark, base), k, ranking.by_count())


def tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences and distinct words per tag: tag, terms, distinct_words."""
    rows = terms.segment_rows(inputs.corpus(spark, base), keep=())
    per_word = rows.groupBy("tag", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_word.groupBy("tag").agg(F.sum("n").alias("terms"), F.count(F.lit(1)).alias("distinct_words"))


def term_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences and distinct words per tag and length: tag, length, terms, distinct_words."""
    rows = terms.segment_rows(inputs.corpus(spark, base), keep=())
    per_word = rows.groupBy("tag", "word").agg(F.count(F.lit(1)).alias("n"))
    return (per_word.groupBy("tag", F.length("word").cast("int").alias("length"))
            .agg(F.sum("n").alias("terms"), F.count(F.lit(1)).alias("distinct_words")))


def normalized_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word counts after NFKC normalisation, punctuation left out: word, cnt."""
    lines = inputs.corpus(spark, base)
    pattern = term_pattern(punctuation=False)
    words = terms.word_rows(lines, (), extract_terms(nfkc(F.col("text")), pattern))
    return terms.word_count(words)


def word_count_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Counts of space-separated tokens, split as ``split_words``: word, cnt."""
    lines = inputs.corpus(spark, base)
    return terms.word_count(terms.word_rows(lines, (), java_split(F.col("text"))))


# ---------------------------------------------------------------- top terms

def top_terms(spark: SparkSession, base: str, k: int = 100, min_len: int = 2,
              filter_first: bool = False, with_lexicon: bool = False, stop: StopList | None = None) -> DataFrame:
    """Ranked word weights: word, cnt, most frequent first.

    Terms are segmented, punctuation and stop words dropped, counted, and the
    top ``k`` by count (ties by word) kept; words shorter than ``min_len`` are
    then dropped, so fewer than ``k`` rows may remain. ``filter_first`` drops
    short words before ranking instead and returns a full ``k`` rows. ``stop``
    replaces the stop list of the tables folder.
    """
    lexicon = inputs.lexicon(spark, base) if with_lexicon else None
    stop = stop if stop is not None else inputs.stop_list(spark, base)
    rows = terms.cloud_term_rows(inputs.corpus(spark, base), stop, lexicon,
                                 min_len=min_len if filter_first else None, keep=())
    top = ranking.top_k(terms.word_count(rows), k)
    return top if filter_first else terms.min_length(top, min_len)


def ranked_terms(lines: DataFrame, stop: StopList, k: int = 100, min_len: int = 2,
                 text_col: str = "value") -> DataFrame:
    """Top terms of any lines with any stop list, ranked as by ``top_terms``: word, cnt."""
    rows = terms.cloud_term_rows(lines, stop, None, min_len=None, keep=(), text_col=text_col)
    return terms.min_length(ranking.top_k(terms.word_count(rows), k), min_len)


def text_files_top_terms(spark: SparkSession, text_path: str, stop_path: str, k: int = 100,
                         min_len: int = 2) -> DataFrame:
    """Top terms of the plain text files at ``text_path`` without the words listed at ``stop_path``: word, cnt."""
    return ranked_terms(read_lines(spark, text_path), StopList.from_text(spark, stop_path), k, min_len)


def top_terms_filter_first(spark: SparkSession, base: str, k: int = 100, min_len: int = 2) -> DataFrame:
    """Top terms with short words removed before ranking: word, cnt."""
    return top_terms(spark, base, k, min_len, filter_first=True)


def top_terms_with_lexicon(spark: SparkSession, base: str, k: int = 100, min_len: int = 2) -> DataFrame:
    """Top terms with Han runs cut by the dictionary: word, cnt."""
    return top_terms(spark, base, k, min_len, with_lexicon=True)


TOP_TERMS_SQL = rf"""
WITH t AS (
  SELECT unnest(regexp_extract_all(lower(text), '{DUCKDB_WORDS}')) AS word FROM title_lines
), kept AS (
  SELECT word FROM t ANTI JOIN (SELECT DISTINCT entry FROM stop_entries) s ON t.word = s.entry
), top AS (
  SELECT word, count(*) AS cnt FROM kept GROUP BY word ORDER BY cnt DESC, word LIMIT 100
)
SELECT word, cnt FROM top WHERE length(word) >= 2 ORDER BY cnt DESC, word
"""

TOP_TERMS_FILTER_FIRST_SQL = rf"""
WITH t AS (
  SELECT unnest(regexp_extract_all(lower(text), '{DUCKDB_WORDS}')) AS word FROM title_lines
), kept AS (
  SELECT word FROM t ANTI JOIN (SELECT DISTINCT entry FROM stop_entries) s ON t.word = s.entry
  WHERE length(word) >= 2
)
SELECT word, count(*) AS cnt FROM kept GROUP BY word ORDER BY cnt DESC, word LIMIT 100
"""

_DUCKDB_TAG = r"""CASE WHEN regexp_matches(word, '^\p{Han}') THEN 'han'
                    WHEN regexp_matches(word, '^\p{L}') THEN 'alpha'
                    WHEN regexp_matches(word, '^\p{N}') THEN 'num' ELSE 'w' END"""

SEGMENT_SQL = rf"""
WITH t AS (
  SELECT line_id, regexp_extract_all(lower(text), '{DUCKDB_TERMS}') AS words FROM title_lines
), e AS (
  SELECT line_id, unnest(range(1, len(words) + 1)) AS pos, unnest(words) AS word FROM t
)
SELECT line_id, pos::INTEGER AS pos, word, {_DUCKDB_TAG} AS tag FROM e
"""

_DUCKDB_TOKENS = """CASE WHEN text = '' THEN ['']
                         WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(text, ' '), ' ') END"""

SPLIT_WORDS_SQL = f"""
WITH t AS (SELECT line_id, {_DUCKDB_TOKENS} AS tokens FROM title_lines)
SELECT line_id, unnest(range(1, len(tokens) + 1))::INTEGER AS pos, unnest(tokens) AS word FROM t
"""

WORD_COUNT_TOKENS_SQL = f"""
SELECT word, count(*) AS cnt FROM (SELECT unnest({_DUCKDB_TOKENS}) AS word FROM title_lines) GROUP BY word
"""

MIN_LENGTH_SQL = rf"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(lower(text), '{DUCKDB_TERMS}')) AS word FROM title_lines)
GROUP BY word HAVING length(word) >= 2
"""

SORT_BY_COUNT_SQL = rf"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS pos FROM (
  SELECT word, count(*) AS cnt
  FROM (SELECT unnest(regexp_extract_all(lower(text), '{DUCKDB_TERMS}')) AS word FROM title_lines)
  GROUP BY word)
"""

TOP_K_SQL = SORT_BY_COUNT_SQL + "QUALIFY pos <= 100\n"

TERM_LENGTH_HISTOGRAM_SQL = rf"""
WITH t AS (SELECT unnest(regexp_extract_all(lower(text), '{DUCKDB_TERMS}')) AS word FROM title_lines)
SELECT tag, length(word)::INTEGER AS length, count(*) AS terms, count(DISTINCT word) AS distinct_words
FROM (SELECT word, {_DUCKDB_TAG} AS tag FROM t) GROUP BY 1, 2
"""

REPEATED_LINES_SQL = r"""
SELECT text, count(*) AS lines, count(DISTINCT source_file) AS files, min(line_id) AS first_line_id
FROM title_lines WHERE NOT regexp_full_match(text, '[\s\p{Z}]*') GROUP BY text HAVING count(*) >= 2
"""

LINE_LENGTH_STATS_SQL = r"""
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(text, '[\s\p{Z}]*')) AS blank_lines,
       sum(length(text))::BIGINT AS chars, max(length(text))::INTEGER AS max_chars,
       max(line_no)::INTEGER AS max_line_no
FROM title_lines GROUP BY source_file
"""

STOPWORD_HIT_RATE_SQL = rf"""
WITH t AS (
  SELECT source_file, unnest(regexp_extract_all(lower(text), '{DUCKDB_WORDS}')) AS word FROM title_lines
), files AS (SELECT DISTINCT source_file FROM title_lines),
stop AS (SELECT DISTINCT entry FROM stop_entries),
per AS (
  SELECT t.source_file, count(*) AS terms, count(stop.entry) AS stopped
  FROM t LEFT JOIN stop ON t.word = stop.entry GROUP BY t.source_file
)
SELECT f.source_file, coalesce(p.terms, 0) AS terms, coalesce(p.stopped, 0) AS stopped,
       CASE WHEN coalesce(p.terms, 0) > 0 THEN p.stopped::DOUBLE / p.terms END AS share
FROM files f LEFT JOIN per p USING (source_file)
"""

WORD_COUNT_SQL = rf"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(lower(text), '{DUCKDB_TERMS}')) AS word FROM title_lines)
GROUP BY word
"""

TAG_COUNTS_SQL = rf"""
WITH t AS (
  SELECT unnest(regexp_extract_all(lower(text), '{DUCKDB_TERMS}')) AS word FROM title_lines
), tagged AS (
  SELECT word, CASE WHEN regexp_matches(word, '^\p{{Han}}') THEN 'han'
                    WHEN regexp_matches(word, '^\p{{L}}') THEN 'alpha'
                    WHEN regexp_matches(word, '^\p{{N}}') THEN 'num' ELSE 'w' END AS tag
  FROM t
)
SELECT tag, count(*) AS terms, count(DISTINCT word) AS distinct_words FROM tagged GROUP BY tag
"""


# ---------------------------------------------------------------- cloud-term jobs

def file_top_terms(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` heaviest cloud terms of each source file: source_file, rank, word, cnt."""
    rows = _cloud_rows(spark, base, keep=("source_file",))
    counts = rows.groupBy("source_file", "word").agg(F.count(F.lit(1)).alias("cnt"))
    top = ranking.top_n_per_group(counts, ["source_file"], ranking.by_count(), n)
    return top.select("source_file", "rank", "word", "cnt")


def channel_term_counts(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` heaviest cloud terms per capture channel (null is a group): channel, rank, word, cnt."""
    rows = _cloud_rows(spark, base, keep=("channel",))
    counts = rows.groupBy("channel", "word").agg(F.count(F.lit(1)).alias("cnt"))
    top = ranking.top_n_per_group(counts, ["channel"], ranking.by_count(), n)
    return top.select("channel", "rank", "word", "cnt")


def daily_trending_terms(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` heaviest cloud terms of each UTC day of writing: day, rank, word, cnt."""
    lines = inputs.corpus(spark, base).where(F.col("written_at").isNotNull())
    rows = terms.cloud_term_rows(lines.withColumn("day", utc_day(F.col("written_at"))),
                                 inputs.stop_list(spark, base), inputs.lexicon(spark, base), keep=("day",))
    counts = rows.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt"))
    top = ranking.top_n_per_group(counts, ["day"], ranking.by_count(), n)
    return top.select("day", "rank", "word", "cnt")


def new_terms_by_day(spark: SparkSession, base: str) -> DataFrame:
    """How many cloud terms are first written on each UTC day: day, new_terms."""
    lines = inputs.corpus(spark, base).where(F.col("written_at").isNotNull())
    rows = terms.cloud_term_rows(lines, inputs.stop_list(spark, base), inputs.lexicon(spark, base),
                                 keep=("written_at",))
    first = rows.groupBy("word").agg(F.min("written_at").alias("first_at"))
    return first.groupBy(utc_day(F.col("first_at")).alias("day")).agg(F.count(F.lit(1)).alias("new_terms"))


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Files, lines and occurrences of every cloud term: word, files, lines, cnt.

    A word's first occurrence is marked inside each line, so only partial
    counts per word and file are shuffled, never a row per line and word.
    """
    arrays = terms.cloud_term_arrays(inputs.corpus(spark, base), inputs.stop_list(spark, base),
                                     inputs.lexicon(spark, base), keep=("source_file", "line_id"))
    rows = terms.marked_rows(arrays, ("source_file",))
    per_file = rows.groupBy("word", "source_file").agg(F.sum("first").alias("l"), F.count(F.lit(1)).alias("c"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("l").alias("lines"),
                                         F.sum("c").alias("cnt"))


def idf_weights(spark: SparkSession, base: str) -> DataFrame:
    """Inverse document frequency of every cloud term, files as documents: word, df, idf."""
    n_files = _corpus_files(spark, base)
    rows = _cloud_rows(spark, base, keep=("source_file",))
    df = rows.select("word", "source_file").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    return df.withColumn("idf", F.log((F.lit(n_files) + 1) / (F.col("df") + 1)))


def tfidf_keywords(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` words most typical of each file by TF-IDF: source_file, rank, word, tf, df, score."""
    n_files = _corpus_files(spark, base)
    rows = _cloud_rows(spark, base, keep=("source_file",))
    # Read twice, for the document frequencies and for the scores.
    tf = checkpointed(rows.groupBy("source_file", "word").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = (tf.join(df, "word")
              .withColumn("score", F.col("tf") * F.log((F.lit(n_files) + 1) / (F.col("df") + 1))))
    top = ranking.top_n_per_group(scored, ["source_file"], [F.col("score").desc(), F.col("word").asc()], n)
    return top.select("source_file", "rank", "word", "tf", "df", "score")


def term_bigrams(spark: SparkSession, base: str, min_count: int = 2) -> DataFrame:
    """Adjacent cloud-term pairs within a line, seen at least ``min_count`` times: first, second, cnt."""
    arrays = terms.cloud_term_arrays(inputs.corpus(spark, base), inputs.stop_list(spark, base),
                                     inputs.lexicon(spark, base))
    w = F.col("words")
    n = F.size(w)
    pairs = F.when(n >= 2, F.zip_with(F.slice(w, 1, n - 1), F.slice(w, 2, n - 1),
                                      lambda a, b: F.struct(a.alias("first"), b.alias("second"))))
    exploded = arrays.select(F.explode_outer(pairs).alias("p")).where("p IS NOT NULL").select("p.first", "p.second")
    return (exploded.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") >= min_count))


def cooccurrence_pairs(arrays: DataFrame, window: int = 4, words_col: str = "words") -> DataFrame:
    """Pairs of different words at most ``window`` places apart in a line: word_a < word_b."""
    w = F.col(words_col)
    n = F.size(w)
    per_gap = [F.when(n > d, F.zip_with(F.slice(w, 1, n - d), F.slice(w, 1 + d, n - d),
                                        lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
               .otherwise(F.array().cast("array<struct<a:string,b:string>>"))
               for d in range(1, window + 1)]
    pairs = arrays.select(F.explode_outer(F.flatten(F.array(*per_gap))).alias("p")).where("p.a <> p.b")
    return pairs.select(F.least("p.a", "p.b").alias("word_a"), F.greatest("p.a", "p.b").alias("word_b"))


def term_cooccurrence(spark: SparkSession, base: str, window: int = 4, min_count: int = 2) -> DataFrame:
    """Co-occurrence counts of different cloud terms within ``window`` places: word_a, word_b, cnt."""
    arrays = terms.cloud_term_arrays(inputs.corpus(spark, base), inputs.stop_list(spark, base),
                                     inputs.lexicon(spark, base))
    return (cooccurrence_pairs(arrays, window).groupBy("word_a", "word_b")
            .agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") >= min_count))


def lexicon_misses(spark: SparkSession, base: str) -> DataFrame:
    """Han characters left as one-character cuts and not themselves words: word, cnt, lines."""
    lines = terms.with_words(inputs.corpus(spark, base), inputs.lexicon(spark, base), False)
    singles = lines.select(F.filter("_w", lambda w: (F.length(w) == 1) & w.rlike(r"\p{IsHan}")).alias("words"))
    misses = terms.marked_rows(singles, ()).join(
        broadcast_if_small(inputs.lexicon_words(spark, base)), "word", "left_anti")
    return misses.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"), F.sum("first").alias("lines"))


# ---------------------------------------------------------------- comparisons

def channel_distinctive_terms(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` cloud terms that set each channel apart from the others: channel, rank, word, cnt, other_cnt, score.

    Words more frequent in the channel than elsewhere are ranked by their
    log-likelihood ratio against all other channels; lines without a channel
    are left out. The counts per channel and word are made once and reused for
    the totals.
    """
    rows = terms.cloud_term_rows(inputs.corpus(spark, base).where("channel IS NOT NULL"), inputs.stop_list(spark, base),
                                 inputs.lexicon(spark, base), keep=("channel",))
    counts = checkpointed(rows.groupBy("channel", "word").agg(F.count(F.lit(1)).alias("cnt")))
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    per_word = counts.groupBy("word").agg(F.sum("cnt").alias("_word"))
    per_channel = counts.groupBy("channel").agg(F.sum("cnt").alias("_here"))
    both = (counts.join(per_word, "word").join(per_channel, "channel")
            .withColumn("other_cnt", F.col("_word") - F.col("cnt")).withColumn("_there", F.lit(total) - F.col("_here")))

    def product(a: str, b: str):  # beyond 64 bits for large corpora
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    def part(cnt: str, size: str):
        expected = F.col(size) * (F.col("_word") / F.lit(float(total)))
        return F.when(F.col(cnt) > 0, F.col(cnt) * F.log(F.col(cnt) / expected)).otherwise(0.0)

    scored = (both.where(product("cnt", "_there") > product("other_cnt", "_here"))
              .withColumn("score", 2 * (part("cnt", "_here") + part("other_cnt", "_there"))))
    top = ranking.top_n_per_group(scored, ["channel"], [F.col("score").desc(), F.col("word").asc()], n)
    return top.select("channel", "rank", "word", "cnt", "other_cnt", "score")


def rising_terms(spark: SparkSession, base: str, n: int = 10, days: int = 7) -> DataFrame:
    """The ``n`` cloud terms of each UTC day that rose most against the ``days`` before: day, rank, word, cnt, before, score.

    score = days * cnt / (before + days), where ``before`` counts the word in the
    ``days`` dates before. The first dates of the corpus, which have no full
    span before them, are left out.
    """
    lines = inputs.corpus(spark, base).where(F.col("written_at").isNotNull()).withColumn("day", utc_day(F.col("written_at")))
    first = lines.agg(F.min("day")).first()[0]
    rows = terms.cloud_term_rows(lines, inputs.stop_list(spark, base), inputs.lexicon(spark, base), keep=("day",))
    counts = rows.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt"))
    earlier = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    scored = (counts.withColumn("before", F.coalesce(F.sum("cnt").over(earlier), F.lit(0)))
              .where(F.col("day") >= F.date_add(F.lit(first).cast("date"), days))
              .withColumn("score", days * F.col("cnt") / (F.col("before") + days)))
    top = ranking.top_n_per_group(scored, ["day"], [F.col("score").desc(), *ranking.by_count()], n)
    return top.select("day", "rank", "word", "cnt", "before", "score")


def term_titles(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` most repeated line texts that contain each cloud term: word, rank, text, lines.

    Equal texts are counted first, so each is segmented once however often it repeats.
    They are put in order once and stand as numbers beside their words, so no text is
    copied for each of its words before the best are known.
    """
    texts = inputs.corpus(spark, base).groupBy("text").agg(F.count(F.lit(1)).alias("lines"))
    placed = checkpointed(texts.orderBy(F.col("lines").desc(), F.col("text").asc())
                          .withColumn("place", F.monotonically_increasing_id()))
    arrays = terms.cloud_term_arrays(placed, inputs.stop_list(spark, base), inputs.lexicon(spark, base),
                                     keep=("place",), key="place")
    rows = arrays.select("place", F.explode(F.array_distinct("words")).alias("word"))
    top = ranking.top_n_per_group(rows, ["word"], [F.col("place").asc()], n)
    return top.join(placed, "place").select("word", "rank", "text", "lines")


# ---------------------------------------------------------------- corpus profile

def _blank(text):
    return text.rlike(BLANK_LINE)


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Texts found in two or more lines: text, lines, files, first_line_id."""
    lines = inputs.corpus(spark, base).where(~_blank(F.col("text")))
    per_file = lines.groupBy("text", "source_file").agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("m"))
    return (per_file.groupBy("text").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("files"),
                                         F.min("m").alias("first_line_id"))
            .where(F.col("lines") >= 2))


def line_length_stats(spark: SparkSession, base: str) -> DataFrame:
    """Size profile per source file: source_file, lines, blank_lines, chars, max_chars, max_line_no."""
    lines = inputs.corpus(spark, base)
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(_blank(F.col("text")), 1)).alias("blank_lines"),
        F.sum(F.length("text")).cast("bigint").alias("chars"),
        F.max(F.length("text")).cast("int").alias("max_chars"),
        F.max("line_no").cast("int").alias("max_line_no"))


def stopword_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of each file's non-punctuation terms that are stop words: source_file, terms, stopped, share."""
    lines = inputs.corpus(spark, base)
    words = lines.select("source_file", F.explode_outer(terms.term_words(F.col("text"), punctuation=False))
                         .alias("word"))
    stop = broadcast_if_small(inputs.stop_list(spark, base).words.withColumn("_hit", F.lit(1)))
    marked = words.join(stop, "word", "left")
    out = marked.groupBy("source_file").agg(F.count("word").alias("terms"), F.count("_hit").alias("stopped"))
    return out.withColumn("share", F.when(F.col("terms") > 0, F.col("stopped") / F.col("terms")))


def vocabulary_stats(spark: SparkSession, base: str) -> DataFrame:
    """One row: lines, blank_lines, terms, distinct_terms, cloud_terms, distinct_cloud_terms."""
    lines = inputs.corpus(spark, base)
    every = terms.word_count(terms.word_rows(lines, (), terms.term_words(F.col("text"))))
    cloud = terms.word_count(_cloud_rows(spark, base, keep=()))
    parts = [lines.agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(_blank(F.col("text")), 1)).alias("blank_lines")),
             every.agg(F.sum("cnt").alias("terms"), F.count(F.lit(1)).alias("distinct_terms")),
             cloud.agg(F.sum("cnt").alias("cloud_terms"), F.count(F.lit(1)).alias("distinct_cloud_terms"))]
    table_of_parts = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    return table_of_parts.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in table_of_parts.columns])


# ---------------------------------------------------------------- approximate and sampled

def approx_vocabulary_size(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct cloud terms and distinct line texts: distinct_terms, distinct_lines."""
    lines = inputs.corpus(spark, base)
    values = (_cloud_rows(spark, base, keep=()).select(F.lit("t").alias("k"), F.col("word").alias("v"))
              .unionByName(lines.select(F.lit("l").alias("k"), F.col("text").alias("v"))))
    est = values.groupBy("k").agg(F.approx_count_distinct("v", rsd).alias("n"))
    return est.agg(F.coalesce(F.max(F.when(F.col("k") == "t", F.col("n"))), F.lit(0)).cast("bigint").alias("distinct_terms"),
                   F.coalesce(F.max(F.when(F.col("k") == "l", F.col("n"))), F.lit(0)).cast("bigint").alias("distinct_lines"))


def approx_heavy_terms(spark: SparkSession, base: str, share: float = 0.001) -> DataFrame:
    """Cloud terms making up at least ``share`` of all cloud-term occurrences: word, cnt.

    Counts are partially aggregated per map task, so the shuffle carries one
    row per word per task; the counts are checkpointed once and reused for
    the total and the threshold filter.
    """
    counts = checkpointed(terms.word_count(_cloud_rows(spark, base, keep=())))
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    return counts.where(F.col("cnt") >= F.lit(share * total))


def approx_line_length_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 line length per channel (null is a group): channel, lines, p50, p90, p99."""
    lines = inputs.corpus(spark, base)
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], accuracy)
    out = lines.groupBy("channel").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return out.select("channel", "lines", *[F.col("q")[i].cast("int").alias(name)
                                             for i, name in enumerate(["p50", "p90", "p99"])])


def sample_lines(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of corpus lines, all columns unchanged.

    Each line is kept when a 53-bit hash of (seed, line_id) falls below the
    fraction, so the choice is independent per line and does not depend on
    how the table is split into partitions.
    """
    lines = inputs.corpus(spark, base)
    u = (F.xxhash64(F.lit(seed), F.col("line_id")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    return lines.where(u < F.lit(fraction))


# ---------------------------------------------------------------- similarity

def similar_files(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """For each file, the ``n`` most similar files by cosine of cloud-term counts:
    source_file, rank, other_file, cosine."""
    rows = _cloud_rows(spark, base, keep=("source_file",))
    vectors = rows.groupBy("source_file", "word").agg(F.count(F.lit(1)).alias("cnt"))
    top = block_cosine(vectors, "source_file", "word", "cnt", top_n=n)
    return top.select(F.col("key_a").alias("source_file"), "rank", F.col("key_b").alias("other_file"), "cosine")


def textrank_keywords(spark: SparkSession, base: str, k: int = 100, window: int = 4) -> DataFrame:
    """The ``k`` cloud terms with the highest TextRank score over the co-occurrence graph: word, score."""
    arrays = terms.cloud_term_arrays(inputs.corpus(spark, base), inputs.stop_list(spark, base),
                                     inputs.lexicon(spark, base))
    arrays = checkpointed(arrays)
    edges = (cooccurrence_pairs(arrays, window).groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("w"))
             .select(F.col("word_a").alias("a"), F.col("word_b").alias("b"), "w"))
    nodes = arrays.select(F.explode("words").alias("node")).distinct()
    scores = textrank(nodes, edges).select(F.col("node").alias("word"), "score")
    return ranking.top_k(scores, k, [F.col("score").desc(), F.col("word").asc()])


def line_keywords(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` cloud terms of each line with the highest TF-IDF, files as documents:
    line_id, rank, word, score.

    tf counts the word in the line, df counts the files holding it, and
    score = tf * ln((files + 1) / (df + 1)); ties go to the smaller word.
    """
    n_files = _corpus_files(spark, base)
    rows = _cloud_rows(spark, base, keep=("line_id", "source_file"))
    tf = checkpointed(rows.groupBy("line_id", "source_file", "word").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.select("word", "source_file").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df, "word").withColumn("score", F.col("tf") * F.log((F.lit(n_files) + 1) / (F.col("df") + 1)))
    top = ranking.top_n_per_group(scored, ["line_id"], [F.col("score").desc(), F.col("word").asc()], n)
    return top.select("line_id", "rank", "word", "score")
