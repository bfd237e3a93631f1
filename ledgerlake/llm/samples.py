"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.stats import join_lookup


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a row, from a checksum of its id; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def sample(rows: DataFrame, size: int, *by: str) -> DataFrame:
    """About ``size`` of the rows for each value of ``by``, the same ones each time; all rows where there are fewer.

    Rows are chosen by a hash of their doc_id. The rows of each value are
    counted first, so the sample stays bounded however large the table is.
    """
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    if not by:
        return rows.where(share < size / max(rows.count(), 1))
    counts = rows.groupBy(*by).agg(F.count("*").alias("_rows"))
    return join_lookup(rows, counts, by).where(share < size / F.col("_rows")).drop("_rows")
