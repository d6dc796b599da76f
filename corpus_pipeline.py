"""A corpus pipeline: quality rules, near-duplicates, mixing to target weights, token encoding.

Each stage takes the documents that the one before kept, and all stages but
the last return the same columns as they were given. Rows that share an id are
one document to the near-duplicate stage and to the draw of the mixing stage; an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm import bpe, minhash_dedup, mixing, quality_lists
from lexiflow.llm.staging import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the base test and the rules learned from the labels.

    Null, empty and short texts fail the base test and go.
    """
    rules = quality_lists.fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_lists.judged(docs, rules).where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates.

    Documents with a null id or without words link with nothing and stay.
    """
    groups = minhash_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(staged(groups, "dropped"), "doc_id", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their target weights.

    A null source or language is a category of its own.
    """
    return mixing.mixed_sample(docs).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its token ids and the digest of the text that they decode to.

    A null text has no tokens and decodes to the empty text. The ids are written before they are
    decoded, so a task never holds an encoding and a decoding Python process at once.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encoded(docs, path).select("doc.doc_id", "doc.source", "doc.lang", "ids")
    return bpe.decoded(staged(coded, "token-ids"), path).select("doc.*", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
