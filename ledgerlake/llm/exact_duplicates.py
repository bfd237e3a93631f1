"""Exact duplicates: documents whose texts are equal but for white space.

Copies are combined in three steps, so that no step has to take in a large
group at once: within each input partition, then among the partitions that
share a salt, then among the winners of the salts. Each step groups by the
whole text beside its digest; a digest alone never makes two texts equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

#: Parts into which the copies of one text are dealt in the second step.
SALTS = 32


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_groups(docs: DataFrame) -> DataFrame:
    """Per distinct text: ``text_sha256``, ``keep_id`` (its smallest doc_id) and ``group_size``."""
    texts = docs.select("doc_id", normalised(F.col("text")).alias("content"))
    salted = (texts.withColumn("salt", F.spark_partition_id() % SALTS)
              .groupBy(F.sha2("content", 256).alias("text_sha256"), "salt", "content")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return (salted.groupBy("text_sha256", "content")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")).drop("content"))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest doc_id stays; null texts count as
    empty ones. A row without a doc_id stays only if no row of its group has
    one. Rows that repeat a doc_id and its text are reported alike.
    """
    rows = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return rows.join(text_groups(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text: that with the smallest doc_id, else any without one."""
    winners = text_groups(docs).select("text_sha256", F.struct("keep_id").alias("key"))
    # A row's own columns travel in one struct, apart from the key.
    rows = docs.select(F.struct("*").alias("own"), F.sha2(normalised(F.col("text")), 256).alias("text_sha256"), F.struct(F.col("doc_id").alias("keep_id")).alias("key"))
    return rows.join(winners, ["text_sha256", "key"], "left_semi").dropDuplicates(["text_sha256", "key"]).select("own.*")


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The duplicate report over all documents."""
    return duplicate_report(read_table(spark, source, "documents", ["doc_id", "text"]))
