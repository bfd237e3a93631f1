"""Spark session settings and shared storage locations.

Every job in the library runs on whatever session the caller hands it. The
helpers here only fill in settings that the jobs rely on (UTC time zone, AQE)
and find the shared folder where jobs may write intermediate and output tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs assume. Time is stored and compared in UTC; AQE re-plans
# joins and coalesces shuffle partitions at run time; skew join splits hot keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    Used by tests and local runs. On a cluster, the platform's session is used
    as is and only :func:`prepare` is applied.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Listing a table with thousands of partition folders runs one
               # listing task per folder by default; a few tasks per core suffice locally.
               .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * shuffle_partitions)))
    conf = {**DEFAULT_CONF, **(extra or {})}
    if CHECKPOINT_CONF not in conf and master.startswith("local"):
        # Local runs only: a cluster session names its shared folder itself.
        conf[CHECKPOINT_CONF] = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on; keep everything else as configured."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, as in a bare local session, a temporary folder
    is created and registered.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(f"name a folder that all machines share in {CHECKPOINT_CONF}")
        folder = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/ledgerlake/{name}/{uuid.uuid4().hex}"
