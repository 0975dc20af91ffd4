"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Settings for extracts of many terabytes: input splits and shuffle partitions of
# a few hundred megabytes, a high initial shuffle width that adaptive execution
# coalesces at run time, skew splitting for hot keys, and RocksDB streaming
# state so de-duplication and running sums can outgrow executor memory.
LARGE_EXTRACT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "crashlens",
    shuffle_partitions: int | None = None,
    large_extract: bool = False,
) -> SparkSession:
    """Return a session configured for the crash analyses.

    Adaptive execution stays on so that joins switch to broadcast only once the
    runtime size of a side is known, skewed partitions are split and small
    shuffle partitions are coalesced.  Timestamps are read and written in UTC.
    ``large_extract`` applies :data:`LARGE_EXTRACT_SETTINGS` for clusters
    reading many terabytes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if large_extract:
        for key, value in LARGE_EXTRACT_SETTINGS.items():
            builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or write intermediate tables
    put them here, because every executor can reach it.  The setting is read
    from the session; a job never invents a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work folder, unique to this call."""
    return f"{shared_dir(spark)}/crashlens/{name}-{uuid.uuid4().hex[:12]}"
