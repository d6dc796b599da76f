"""URL filtering by pattern rules that are found through their rarest literal token."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.folding import ascii_lower
from lexiflow.llm.staging import small_side, staged

# Places rules: a host with all its subdomains, the beginning of the path, and the verdict.
PLACE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Pattern rules for unwanted pages: "*" stands for any characters, "^" for the edge of a word.
PATTERN_RULES = [
    "^cheap^pills^", "^buy^pills^", "^online^casino^", "^casino^bonus^", "^free^slots^", "^sports^betting^",
    "^payday^loans^", "^spam^farm^", "^link^farm^", "^adult^webcam^", "^xxx^", "^porn^", "^viagra^", "^cialis^",
    "^replica^watches^", "^essay^writing^service^", "^crack^keygen^", "^warez^", "^torrent^download^",
]

_WORD = "[a-z0-9]+"


def host_of(url: Column) -> Column:
    """The host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The path: after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, places: list[tuple[str, str, str]] | None = None,
               patterns: list[str] | None = None) -> DataFrame:
    """Rules as rows: rule, verdict, weight, regex and the literal tokens that every match holds.

    Both kinds match against the host followed by the path, which begins with the first slash. Longer places weigh
    more; patterns weigh nothing, so any matching place overrules them. Tokens
    are whole words of a rule; the last word of a path that doesn't end in a
    separator may go on in the URL and isn't one.
    """
    rows = []
    for host, path, verdict in PLACE_RULES if places is None else places:
        host = host.lower()
        tokens = re.findall(_WORD, host) + re.findall(_WORD + "(?![a-z0-9])(?=.)", path.lower(), re.S)
        rows.append((host + path, verdict, len(host + path), rf"^(?:[^/]*\.)?{_quoted(host + path)}", tokens))
    for pattern in PATTERN_RULES if patterns is None else patterns:
        pieces = {"*": "(?s:.*)", "^": "(?:[^a-z0-9]+|^|$)"}
        body = "(?i)" + "".join(pieces.get(x) or _quoted(x) for x in re.split(r"([*^])", pattern.lower()))
        whole = re.findall(rf"(?<=\^){_WORD}(?=\^)", pattern.lower())
        rows.append((None, "block", 0, body, whole))
    return spark.createDataFrame(rows, "rule string, verdict string, weight int, regex string, tokens array<string>")


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9 ])", r"\\\1", text) if text.isascii() else rf"\Q{text}\E"


def judged_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                rules: DataFrame | None = None) -> DataFrame:
    """Judge every URL by the rules: id, host, path, rule, verdict.

    Each rule is filed under the one of its tokens that is rarest among the
    given URLs. The distinct words of a URL fetch the rules filed under them,
    and only those run their regular expression. The heaviest match decides,
    ``allow`` before ``block`` between equals; ``rule`` names it if it is a place.
    URLs that no rule matches are allowed.

    A URL that is null or has no ``://`` has an empty host and path and is
    allowed. One row returns for each input row, equal ones included; other
    columns are ignored. A rule without a whole literal word can't be filed
    and raises.
    """
    rules = rule_table(pages.sparkSession) if rules is None else rules
    if unfiled := rules.where("size(tokens) = 0").first():
        raise ValueError(f"no literal word to file the rule under: {unfiled}")
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    words = F.array_distinct(F.regexp_extract_all(ascii_lower(F.concat("host", "path")), F.lit(_WORD), 0))
    named = rules.select(F.monotonically_increasing_id().alias("no"), "*", F.explode("tokens").alias("token"))
    vocabulary = small_side(rules.select(F.explode("tokens").alias("token")).distinct())
    seen = (urls.select(F.explode(words).alias("token")).join(vocabulary, "token")
            .groupBy("token").agg(F.count("*").alias("n")))
    filed = (named.join(seen, "token", "left").groupBy("no", "rule", "verdict", "weight", "regex")
             .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("rarest")))
    index = small_side(staged(filed.select("rule", "verdict", "weight", "regex",
                                           F.col("rarest.token").alias("token")), "rules"))
    # The empty word keeps URLs without words.
    keys = urls.withColumn("token", F.explode(F.concat(words, F.array(F.lit("")))))
    matched = F.rlike(F.concat("host", "path"), F.col("regex"))
    hit = F.when(matched, F.struct("weight", (F.col("verdict") == "allow").alias("allow"), "rule"))
    best = (keys.join(index, "token", "left").groupBy("row", "id", "host", "path").agg(F.max(hit).alias("hit")))
    return best.select(F.col("id").alias(id_col), "host", "path", F.col("hit.rule").alias("rule"),
                       F.when(F.col("hit.allow") | F.col("hit").isNull(), "allow").otherwise("block").alias("verdict"))
