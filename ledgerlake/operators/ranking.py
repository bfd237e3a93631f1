"""Global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`global_row_number` ranks a whole table instead by range-partitioning it
on the full sort key (Spark samples the key to choose balanced boundaries),
numbering rows inside each sorted partition, and adding the row count of all
earlier partitions. Only one row per partition -- its count -- is combined in
one place. The ranged, numbered table is checkpointed so that the counts and
the final numbering read exactly the same partitions even if tasks re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import shared_dir

_OFFSET_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      partitions: int | None = None, kind: str = "int") -> DataFrame:
    """``df`` with ``name`` = 1-based position in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for the numbers
    to be reproducible. ``kind`` is the type of the numbers; name ``bigint`` for
    tables that may hold more than two thousand million rows.
    """
    spark = df.sparkSession
    shared_dir(spark)  # checkpoint() below needs the shared folder registered
    # As many ranges as the input has partitions: small inputs stay small.
    n = partitions or max(1, df.rdd.getNumPartitions())
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _OFFSET_BITS)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast(kind))
            .drop("_pid", "_mid", "_off"))
