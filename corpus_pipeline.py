"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, source) and returns what it keeps of ``docs``;
``source`` is the folder with the other tables. The result of a stage is
written before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import bpe, decontamination, exact_duplicates, near_duplicates, toxicity
from ledgerlake.session import new_output_dir
from ledgerlake.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return toxicity.drop_toxic(docs, read_table(spark, source, "labels", ["doc_id", "toxic"]))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark items."""
    return decontamination.remove_benchmark_text(docs, read_table(spark, source, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents with their token ids and the text that these decode to."""
    return bpe.tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("token ids", encode_text),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of ``source``."""
    folder = new_output_dir(spark, "corpus")
    docs = read_table(spark, source, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
