"""Daily sales totals kept in step with payments that are re-delivered and corrected.

A later row of an id replaces the earlier one, so a load can move an id's
amount to another day or make it stop counting. The stream's state holds the
rows of each id, marked with the load that brought them. For each load, the
totals table gets one row for each day that the load touched: what the ids'
current rows add to it now, less what they added before. A day's total is the
sum of its rows, and a day left without sales drops out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import calendar_day
from ..operators.current import is_sale

STATE = ("ingested_at", "timestamp", "amount", "declined")
TOTALS = "day date, sales long, amounts long, total_sales decimal(20,2)"


def rows_by_id(payments: DataFrame) -> DataFrame:
    """A stream of the ids in each load with all their rows so far.

    In a stream the current time is that of the load, and a load repeated after
    a stop has the time it had at first.
    """
    marked = payments.select("id", *STATE, F.current_timestamp().alias("load"))
    return marked.groupBy("id").agg(F.collect_set(F.struct("ingested_at", "load", "timestamp", "amount", "declined")).alias("rows"))


def day_changes(ids: DataFrame) -> DataFrame:
    """Per touched day: change in sales, in sales with an amount, and in the summed amount."""
    latest_load = F.array_max(F.transform("rows", lambda row: row["load"]))
    known = ids.select("rows", latest_load.alias("latest_load"))
    now = F.array_max("rows")
    before = F.array_max(F.filter("rows", lambda row: row["load"] < F.col("latest_load")))
    signed = known.select(F.explode(F.array(F.struct(F.lit(1).alias("sign"), now.alias("row")), F.struct(F.lit(-1).alias("sign"), before.alias("row")))).alias("x"))
    amount = F.coalesce(F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount")), F.lit(0))
    return (signed.select("x.sign", "x.row.*").where(is_sale() & F.col("timestamp").isNotNull())
            .groupBy(calendar_day("timestamp").alias("day"))
            .agg(F.sum("sign").alias("sales"), F.sum(F.when(F.col("amount").isNull(), 0).otherwise(F.col("sign"))).alias("amounts"),
                 F.sum(amount).cast("decimal(20,2)").alias("total_sales"))
            .where("sales <> 0 or amounts <> 0 or total_sales <> 0"))


def totals_of(changes: DataFrame) -> DataFrame:
    """The daily totals that the stored changes add up to."""
    days = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("sales", "amounts", "total_sales")])
    return days.where(F.col("sales") > 0).select(
        "day", F.when(F.col("amounts") > 0, F.col("total_sales")).cast("decimal(20,2)").alias("total_sales"))
