"""Exact duplicates: texts that are equal once white space is removed.

Copies are combined in three steps that each compare the whole normalised
text, not just its digest: within every scan task, among the tasks that share
a salt, and among the salts. A text that makes up a third of the corpus
therefore reaches the last step as one row per salt. Everything runs as
DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import documents, id_text_key, keep_matching

WHITE_SPACE = " \t\n\x0b\x0c\r"
_ID_RANGE = Decimal(2**64)
_LARGEST_ID = Decimal(2**63 - 1)


def squeezed(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _preference(text: Column, doc_id: Column) -> Column:
    """One number that orders copies by length of the original text, then by smallest id.

    A fixed-width number lets Spark combine copies in a hash map; a struct
    would force it to sort the texts.
    """
    length = F.length(F.coalesce(text, F.lit(""))).cast("decimal(11,0)")
    return length * F.lit(_ID_RANGE) + (F.lit(_LARGEST_ID) - doc_id.cast("decimal(20,0)"))


def _preferred_id(preference: Column) -> Column:
    return (F.lit(_LARGEST_ID) - preference % F.lit(_ID_RANGE)).cast("bigint")


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """One row per distinct normalised text: text_sha256, content_hash, content_bytes, keep_id, group_size."""
    rows = docs.select(
        squeezed(F.col(text_col)).alias("content"),
        _preference(F.col(text_col), F.col(id_col)).alias("preference"),
        # The scan task's number: each task sends one row per text.
        (F.spark_partition_id() % salts).alias("salt"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    salted = rows.groupBy("text_sha256", "salt", "content").agg(F.max("preference").alias("preference"), F.count(F.lit(1)).alias("copies"))
    groups = salted.groupBy("text_sha256", "content").agg(F.max("preference").alias("preference"), F.sum("copies").alias("group_size"))
    return groups.select("text_sha256", *_identity(F.col("content")), _preferred_id(F.col("preference")).alias("keep_id"), "group_size")


def _identity(content: Column) -> list[Column]:
    """Told apart with the digest: a second hash and the size of the normalised text."""
    return [F.xxhash64(content).alias("content_hash"), F.octet_length(content).alias("content_bytes")]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """The group of every row: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the longest original text stays, then the one
    with the smallest id. Null texts count as empty and are equal to each
    other. Rows that repeat an id are all listed. A row without an id never
    stays while a copy has one; a group without any id has a null keep_id and
    keeps its rows. Other columns of ``docs`` are ignored.
    """
    members = docs.select(F.col(id_col).alias("member_id"), squeezed(F.col(text_col)).alias("content"))
    members = members.select("member_id", F.sha2("content", 256).alias("text_sha256"), *_identity(F.col("content")))
    groups = text_groups(docs, id_col, text_col, salts)
    joined = members.join(groups, ["text_sha256", "content_hash", "content_bytes"])
    return joined.select(F.col("member_id").alias(id_col), "keep_id", "group_size", F.col("member_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in :func:`exact_duplicates`."""
    groups = text_groups(docs, id_col, text_col, salts).withColumnsRenamed({"keep_id": "group_keep_id", "text_sha256": "group_sha256"})
    content = squeezed(F.col(text_col))
    members = docs.select(
        F.col(id_col).alias("member_id"), F.sha2(content, 256).alias("group_sha256"), *_identity(content), F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("size"), *[k.alias(n) for k, n in zip(id_text_key(id_col, text_col), ("row_id", "row_hash"))]
    )
    winners = members.join(groups, ["group_sha256", "content_hash", "content_bytes"]).where(F.col("member_id").eqNullSafe(F.col("group_keep_id")))
    # Rows that repeat an id may differ in white space: the longest stays.
    chosen = winners.groupBy("group_sha256", "content_hash", "content_bytes").agg(F.max(F.struct("size", "row_id", "row_hash")).alias("best"))
    return keep_matching(docs, chosen.select("best.row_id", "best.row_hash"), id_col, text_col, once=True)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(documents(spark, tables_dir))
