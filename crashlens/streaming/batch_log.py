"""Exactly-once micro-batch output without deleting anything.

A ``foreachBatch`` sink writes batch N into a fresh attempt folder,
``<table>/batch_id=N/attempt=<id>``.  Spark's file committer writes the
``_SUCCESS`` marker only after every file of the attempt is in place, so an
attempt with the marker is complete.  A batch replayed after a restart finds
its committed attempt and writes nothing; an attempt cut short by a failure
has no marker and is ignored by readers.  Readers take, per batch id, the
first committed attempt, so every batch counts exactly once and no earlier
output is ever removed or rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _listing(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return fs, []
    return fs, [status.getPath() for status in fs.listStatus(p) if status.isDirectory()]


def _committed(spark: SparkSession, batch_dir: str) -> str | None:
    """Path of the first committed attempt in one batch's folder."""
    fs, attempts = _listing(spark, batch_dir)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done = (a.toString() for a in attempts if a.getName().startswith("attempt=") and fs.exists(hadoop_path(a, "_SUCCESS")))
    return min(done, default=None)


def committed_attempts(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Batch id -> path of its first committed attempt folder."""
    _, batches = _listing(spark, table_dir)
    chosen: dict[int, str] = {}
    for batch in batches:
        name = batch.getName()
        if not name.startswith("batch_id="):
            continue
        if done := _committed(spark, batch.toString()):
            chosen[int(name.split("=", 1)[1])] = done
    return chosen


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write the rows of one micro-batch unless an earlier attempt already committed them."""
    table_dir = table_dir.rstrip("/")
    if _committed(df.sparkSession, f"{table_dir}/batch_id={batch_id}"):
        return
    df.write.parquet(f"{table_dir}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")


def has_batches(spark: SparkSession, table_dir: str) -> bool:
    return bool(committed_attempts(spark, table_dir))


def read_batches(spark: SparkSession, table_dir: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of every committed batch (only batch ids below ``before`` if given), with batch_id."""
    attempts = {b: p for b, p in committed_attempts(spark, table_dir).items() if before is None or b < before}
    if not attempts:
        return spark.createDataFrame([], StructType([*schema.fields, StructField("batch_id", LongType())]))
    df = spark.read.schema(schema).option("basePath", table_dir.rstrip("/")).parquet(*attempts.values())
    return df.select(*schema.fieldNames(), F.col("batch_id").cast("bigint").alias("batch_id"))
