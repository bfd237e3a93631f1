"""Current state of a re-delivered fact.

Payments arrive more than once: exact copies are re-delivered, and a later
record may correct an earlier one. The *current* row of an id is the one with
the latest ``ingested_at``; rows equal in id and ingested_at are identical.

The latest row per key is taken with one aggregate, ``max_by(column, order)``
for each column, grouped by the key; for numbers, decimals and timestamps it needs no sort. Unlike a window, the aggregate runs a partial (map-side)
step before the shuffle, so a key repeated many times -- even a group of
copies holding a large share of the table -- collapses to one row per map task
before it crosses the network. Only the requested columns are aggregated,
so the Parquet scan reads just those.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table


def latest_per_key(df: DataFrame, key: str | list[str], order: str,
                   columns: Iterable[str] | None = None, whole_rows: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows tied on (key, order) must be identical; any of them is returned.

    Each column carries a copy of ``order`` through the shuffle. With
    ``whole_rows`` the columns travel as one value with one copy, which is
    smaller for a job that keeps all of them. Columns that a job drops later
    are then still read and shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns if columns is not None else df.columns)
            if c not in keys and c != order]
    if whole_rows and cols:
        return (df.groupBy(*keys).agg(F.max(order).alias(order), F.max_by(F.struct(*cols), order).alias("_row"))
                .select(*keys, order, "_row.*"))
    return df.groupBy(*keys).agg(F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in cols])


def current_payments(spark: SparkSession, source: str,
                     columns: Iterable[str] | None = None, whole_rows: bool = False) -> DataFrame:
    """Current payments (latest ``ingested_at`` per id) with ``columns``; ``whole_rows`` as in :func:`latest_per_key`."""
    wanted = list(columns) if columns is not None else None
    payments = read_table(spark, source, "payments")
    if wanted is not None:
        payments = payments.select(*dict.fromkeys(["id", "ingested_at", *wanted]))
    return latest_per_key(payments, "id", "ingested_at", wanted, whole_rows)


def is_sale(declined: Column | None = None) -> Column:
    """A sale is a row with ``declined = 0``; NULL declined is not a sale."""
    flag = declined if declined is not None else F.col("declined")
    return F.coalesce(flag == 0, F.lit(False))


def current_sales(spark: SparkSession, source: str,
                  columns: Iterable[str] | None = None) -> DataFrame:
    """Current payments that are sales."""
    cols = list(columns) if columns is not None else None
    wanted = None if cols is None else list(dict.fromkeys([*cols, "declined"]))
    df = current_payments(spark, source, wanted).where(is_sale())
    return df if cols is None else df.select("id", *[c for c in cols if c != "id"])
