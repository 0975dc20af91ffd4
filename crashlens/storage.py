"""Intermediate tables in the cluster's shared work folder, and joins that adaptive execution can split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import new_work_dir


class StoredTable:
    """A DataFrame written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Writing cuts the lineage and survives lost executors.  ``drop`` removes the
    folder, which this object created itself; call it once nothing reads the
    table any more.
    """

    def __init__(self, df: DataFrame, name: str):
        self._spark = df.sparkSession
        self._path = new_work_dir(self._spark, name)
        df.write.option("compression", "zstd").parquet(self._path)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        _delete(self._spark, self._path)


def _delete(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back; the files stay for later readers."""
    return StoredTable(df, name).df


def redealt(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``key`` passed through an expression that changes no value.

    An aggregation on a join's key otherwise feeds the join without a shuffle of
    its own, and adaptive execution only splits hot keys between two shuffles.
    After this step the (reduced) side is dealt again for the join, so the other
    side's hot keys spread over many tasks.
    """
    kind = dict(df.dtypes)[key]
    if kind == "string":
        return df.withColumn(key, F.concat(F.col(key), F.lit("")))
    return df.withColumn(key, (F.col(key) + F.lit(0)).cast(kind))
