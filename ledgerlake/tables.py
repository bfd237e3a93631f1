"""Loading the stored tables of a data folder.

A *source* is a folder holding one Parquet table per name
(``<source>/payments.parquet``, ``<source>/merchants.parquet`` ...). Jobs read
only the columns they use so that Parquet column pruning applies.

Timestamps are instants; every job reports calendar days, hours and years in
UTC, so reading a table pins the session time zone to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read one stored table, optionally projected to ``columns``."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(source, name))
    return df.select(*columns) if columns else df
