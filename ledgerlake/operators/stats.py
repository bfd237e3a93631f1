"""Distributed exact statistics.

Exact quantiles are order statistics: the value at a given rank of its group.
Values are counted first, and the counts are laid out in ranges of (group,
value). Adding up the ranges tells which of them hold a wanted rank, and only
those are sorted. A range holds a bounded share of all distinct values, so a
group with very many of them is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..session import shared_dir


#: Rows of a lookup table up to which every task gets all of it.
SMALL_TABLE_ROWS = 100_000


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str],
                    count_name: str | None = None) -> DataFrame:
    """Quantiles with linear interpolation at position ``p * (n - 1)`` (0-based).

    Returns one row per group with a non-NULL value: ``keys``, optionally the
    count ``count_name`` and one double column per name in ``names``. A NULL key
    is a group of its own.
    """
    shared_dir(df.sparkSession)
    group = F.struct(F.lit(0).alias("_all"), *keys).alias("_group")
    counted = df.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    # Stored, so that a range keeps its number when a task runs again.
    ranged = counted.repartitionByRange("_group", "_value").withColumn("_range", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("_group", "_range").agg(F.sum("_rows").alias("_size"))
              .select("_group", "_range", "_size", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"),
                      F.sum("_size").over(whole).alias("_n")))
    places = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    wanted = [rank for place in places for rank in (F.floor(place), F.ceil(place))]
    held = F.exists(F.array(*wanted), lambda rank: (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_size")))
    running = Window.partitionBy("_group", "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sorted_values = (ranged.join(ranges.where(held), ["_group", "_range"])
                     .withColumn("_end", F.col("_start") + F.sum("_rows").over(running)))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_rows") <= rank) & (rank < F.col("_end")), F.col("_value"))).cast("double")

    found = sorted_values.groupBy("_group").agg(
        F.first("_n").cast("bigint").alias("_n"),
        *[x for i, place in enumerate(places) for x in (at(F.floor(place)).alias(f"_low{i}"), at(F.ceil(place)).alias(f"_high{i}"))])
    return found.select(*[F.col(f"_group.{k}").alias(k) for k in keys], *([F.col("_n").alias(count_name)] if count_name else []), *[
        (F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * (place - F.floor(place))).alias(name)
        for i, (place, name) in enumerate(zip(places, names))])


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    return exact_quantiles(df, keys, value, [0.5], [name])


def join_lookup(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the columns that ``table`` has for each row's ``keys``; NULL where it has none.

    A table of up to SMALL_TABLE_ROWS rows goes to every task, and the rows of
    ``df`` stay where they are, however many share a key. A larger one is joined
    by key.
    """
    shared_dir(df.sparkSession)
    table = table.checkpoint()
    small = table.limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS
    return df.join(F.broadcast(table) if small else table, list(keys), "left")


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small table of fixed rows (labels, rule tables), safe to broadcast."""
    return F.broadcast(spark.createDataFrame(list(rows), schema))


def integer_range(spark: SparkSession, n: int, name: str) -> DataFrame:
    """Rows ``0 .. n-1`` in one column, for complete bin or calendar grids."""
    return F.broadcast(spark.range(n).select(F.col("id").cast(T.IntegerType()).alias(name)))
