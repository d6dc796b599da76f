"""Exact duplicates: documents grouped by a 128-bit content hash, with the texts themselves compared."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.folding import ascii_lower
from lexiflow.llm.staging import small_side, staged

# Repeated hashes that are sent to every task, 32 bytes each; more are handled by shuffles.
_HASHES = 1_000_000


def content_hash(text: Column) -> Column:
    """The first 128 bits of the text's SHA-256, as hexadecimal digits."""
    return F.substring(F.sha2(text, 256), 1, 32)


def clashing_hashes(keyed: DataFrame, repeated: DataFrame) -> DataFrame:
    """The hashes in ``repeated`` that stand for more than one text: key.

    Every task first reduces the copies it holds to one row per text, so that a
    group of copies of any size is compared without gathering it.
    """
    if repeated.count() <= _HASHES:
        keyed = keyed.join(F.broadcast(repeated), "key", "left_semi")
    texts = keyed.groupBy("key", "text").agg(F.count("*").alias("n"))
    return staged(texts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "clashes")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, keep_largest: bool = False,
                     hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Find equal texts: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z. One row of
    each group is kept, the one with the smallest id (``keep_largest``: the largest),
    and ``keep_id`` names it. Different texts that share a hash are
    told apart by their bytes.

    A null text counts as empty. A row with a null id is kept only where its group has
    no other; of rows that share text and id one is kept. One row returns
    for each input row; other columns are ignored.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", hash_of(F.col("text")))

    def hashed() -> DataFrame:
        return staged(keyed.select("id", "key", F.sha2("text", 256).alias("text_sha256"),
                                   F.monotonically_increasing_id().alias("row")), "hashes")

    rows = hashed()
    repeated = staged(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated")
    clashes = clashing_hashes(keyed, repeated)
    if not clashes.isEmpty():
        keyed = (keyed.join(small_side(clashes.withColumn("clash", F.lit(True))), "key", "left")
                 .withColumn("key", F.when(F.col("clash"), F.concat("key", "text")).otherwise(F.col("key"))))
        rows = hashed()

    first = (F.max(F.struct(F.col("id").isNotNull(), "id", "row")) if keep_largest
             else F.min(F.struct(F.col("id").isNull(), "id", "row")))
    groups = staged(rows.groupBy("key").agg(F.count("*").alias("n"), first.alias("first")).where("n > 1"), "groups")
    found = rows.join(small_side(groups, _HASHES), "key", "left")
    alone = F.col("n").isNull()
    return found.select(F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
                        F.coalesce("n", F.lit(1)).alias("group_size"),
                        (alone | (F.col("row") == F.col("first.row"))).alias("kept"), "text_sha256")
