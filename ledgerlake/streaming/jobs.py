"""Structured Streaming jobs over folders of payments that grow file by file.

What a job has read and what it remembers of it are in Spark's checkpoint. Its
output table has one folder for each load. A load that is repeated after a
stop adds only the rows that its folder lacks, so each row is stored once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from . import daily_totals

DEDUP_COLUMNS = ("id", "card_id", "business_id", "timestamp", "amount", "declined", "product_ids", "user_id",
                 "ingested_at")

# Where a stream keeps its state: on the executors' disks rather than in their memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """What is stored at ``path``, or None where nothing is; any other fault is raised."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as fault:
        if fault.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def payments_stream(spark: SparkSession, landing: str, files_per_load: int | None = 1) -> DataFrame:
    """Landed payment files as a stream, oldest file first; None takes all new files as one load."""
    stream = spark.readStream.schema(spark.read.parquet(landing).schema).option("latestFirst", "false")
    if files_per_load:
        stream = stream.option("maxFilesPerTrigger", files_per_load)
    return stream.parquet(landing)


def append_loads(stream: DataFrame, rows_of: Callable[[DataFrame], DataFrame], key: Sequence[str], table: str, checkpoint: str, mode: str) -> None:
    """Store ``rows_of`` each load of what has landed, under ``table``; ``key`` tells the rows of a load apart.

    A new checkpoint numbers its loads from 0 again, so over a table that has
    loads it would take new ones for stored ones. That is refused.
    """
    spark = stream.sparkSession
    if read_stored(spark, table) is not None and read_stored(spark, f"{checkpoint}/metadata", "text") is None:
        raise ValueError(f"{table} has loads of another stream: give the checkpoint that wrote them, or a new folder")

    def store(load: DataFrame, number: int) -> None:
        folder = f"{table}/load={number}"
        rows = rows_of(load)
        stored = read_stored(load.sparkSession, folder)
        if stored is not None:
            rows = rows.join(stored.select(*key), list(key), "left_anti")
        rows.write.mode("append").parquet(folder)

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        (stream.writeStream.outputMode(mode).foreachBatch(store).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set(STATE_STORE, before)


def run_daily_sales_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_load: int | None = 1) -> DataFrame:
    """Bring the stored daily sales totals in step with the payments landed by now; returns the totals."""
    ids = daily_totals.rows_by_id(payments_stream(spark, landing, files_per_load))
    # One row for each touched day fits one file.
    append_loads(ids, lambda load: daily_totals.day_changes(load).repartition(1), ["day"], f"{root}/totals", checkpoint, "update")
    changes = read_stored(spark, f"{root}/totals")
    return daily_totals.totals_of(spark.createDataFrame([], daily_totals.TOTALS) if changes is None else changes)


def run_dedup_stream(spark: SparkSession, landing: str, root: str, checkpoint: str) -> DataFrame:
    """Emit each payment id once, on its first arrival; returns the emitted rows.

    The ids seen so far are state of the stream. Spark tells which ids of a
    landed file are new, whatever row it meets first; their earliest rows are
    then taken from that file.
    """
    landed = lambda session: session.read.parquet(landing).select(*DEDUP_COLUMNS, F.col("_metadata.file_path").alias("_file"))

    def first_rows(new: DataFrame) -> DataFrame:
        new = new.persist()
        file = new.select("_file").first()
        # A file without new ids adds nothing.
        rows = landed(new.sparkSession).where(F.col("_file") == (file[0] if file else ""))
        ids = new.select(F.col("id").alias("_id"))
        return (rows.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi").groupBy("id")
                .agg(*[F.min_by(c, "ingested_at").alias(c) for c in DEDUP_COLUMNS[1:-1]], F.min("ingested_at").alias("ingested_at")))

    arrivals = payments_stream(spark, landing).select("id", F.col("_metadata.file_path").alias("_file"))
    append_loads(arrivals.dropDuplicates(["id"]), first_rows, ["id"], f"{root}/emitted", checkpoint, "append")
    emitted = read_stored(spark, f"{root}/emitted")
    return (landed(spark).limit(0) if emitted is None else emitted).select(*DEDUP_COLUMNS)
