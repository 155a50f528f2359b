"""Exact duplicates: texts that are equal once white space is removed.

Documents are grouped by the 128-bit hash of their normalised text. Texts
that share a hash are then compared byte by byte, so that two different texts
never meet in a group. Of each group the document with the longest original
text stays, among equally long ones that with the smallest id.

Only hashes and lengths are shuffled for all documents. Texts move for repeated
hashes alone, and copies collapse before that shuffle, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.tables import WHITE_SPACE, documents, rows_near, stage


def normalised(text: Column) -> Column:
    """`text` without ASCII white space; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of `docs` (`doc_id`, `text`): doc_id, keep_id, group_size, kept, text_sha256.

    Null and blank texts are equal to each other. Rows that repeat an id count
    separately. A null id is kept only where its group has no other row as
    long. Other columns of `docs` are ignored. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("length"),
                        normalised(F.col("text")).alias("normal"))
    keyed = stage(texts.select("doc_id", "length", content_hash(F.col("normal")).alias("content_hash"),
                               F.sha2("normal", 256).alias("text_sha256")), "exact-keys")
    repeated = keyed.groupBy("content_hash").count().filter("count > 1").select("content_hash")
    keyed = _separate_collisions(docs, keyed, repeated, content_hash)

    # Longest text first, then the smallest id: ~id reverses the order without overflow.
    best = F.max(F.struct("length", F.bitwise_not("doc_id").alias("reversed_id")))
    groups = (keyed.groupBy("content_hash", "variant").agg(F.count("*").alias("group_size"), best.alias("best"))
              .filter("group_size > 1")
              .select("content_hash", "variant", "group_size", F.bitwise_not("best.reversed_id").alias("keep_id")))
    single = F.col("group_size").isNull()
    return (keyed.join(groups, ["content_hash", "variant"], "left")
            .withColumn("keep_id", F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def _separate_collisions(docs: DataFrame, keyed: DataFrame, repeated: DataFrame,
                         content_hash: Callable[[Column], Column]) -> DataFrame:
    """`keyed` with a `variant` that tells apart different texts under one hash.

    Grouping by the text itself compares bytes. A variant is the digest of a
    text, needed only where a hash has more than one text."""
    suspects = stage(keyed.join(repeated, "content_hash", "left_semi").select("doc_id").distinct(), "exact-suspects")
    normal = normalised(F.col("text"))
    variants = (rows_near(docs, suspects).join(suspects, "doc_id", "left_semi")
                .select(content_hash(normal).alias("content_hash"), normal.alias("normal"))
                .groupBy("content_hash", "normal").agg(F.count("*").alias("copies")))
    collided = stage(variants.groupBy("content_hash").count().filter("count > 1").select("content_hash"),
                     "exact-collisions")
    if collided.isEmpty():
        return keyed.withColumn("variant", F.lit(""))
    return (keyed.join(collided.withColumn("collides", F.lit(True)), "content_hash", "left")
            .withColumn("variant", F.when(F.col("collides"), F.col("text_sha256")).otherwise(F.lit("")))
            .drop("collides"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, with all their columns."""
    stay = exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_stays"))
    return docs.join(stay, F.col("doc_id").eqNullSafe(F.col("_stays")), "left_semi")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of the folder."""
    return exact_duplicates(documents(spark, folder))
