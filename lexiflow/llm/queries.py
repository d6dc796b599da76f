"""Queries over the text tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm import (bpe, embedding_dedup, exact_dedup, interpolated_lm, license_scan, minhash_dedup, mixing,
                          page_templates, quality_lists, url_filter, warc_bundles)
from lexiflow.session import work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def minhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id, kept."""
    return minhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def quality_decision_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document, by rules learned from the labels."""
    docs = _table(spark, tables_dir, "documents")
    rules = quality_lists.fit_rules(docs, _table(spark, tables_dir, "labels"))
    return quality_lists.judged(docs.select("doc_id", "text"), rules).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def target_weight_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of the corpus by tokens, drawn to tempered weights of source, language and topic."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixing.mixed_sample(docs).select("doc.doc_id", "source", "lang", "topic", "n_tokens", "probability")


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.encoded(docs, path).select("doc.doc_id", "ids")
    return bpe.decoded(coded, path).select(
        "doc.doc_id", F.size("doc.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("doc.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the place and pattern rules: page_id, host, path, rule, verdict."""
    return url_filter.judged_urls(_table(spark, tables_dir, "pages"))


def licence_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with the labels they stand for."""
    return license_scan.licences(_table(spark, tables_dir, "documents"))


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC bundles and read the records back from them."""
    folder = work_dir(spark, "warc")
    index = warc_bundles.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc_bundles.read_archives(index, folder, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def template_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return page_templates.main_text(_table(spark, tables_dir, "pages"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings: vec_id, n_links, component_id, kept."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a bigram model learned from four fifths of them."""
    return interpolated_lm.scored(_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents, the largest id of each kept: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"), keep_largest=True)
