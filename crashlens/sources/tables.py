"""Readers for the six typed crash tables.

Tables are read lazily with their declared schemas, so a query that needs two
columns of ``units`` scans only those two parquet columns, and filters reach the
scan as pushed-down predicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One typed table stored as parquet at ``<data_dir>/<name>.parquet``.

    The declared schema is passed to the reader, so column names, order and
    types never depend on inference.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv_table(spark: SparkSession, path: str | list[str], name: str, **options: str) -> DataFrame:
    """Comma-separated text with a header line, bound by position to a declared schema.

    The header is skipped whatever its text; empty fields and unparsable numbers
    become NULL, short lines are padded with NULL and extra fields are dropped.
    """
    reader = spark.read.schema(TABLE_SCHEMAS[name]).option("header", "true").option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


@dataclass
class CrashTables:
    """The six crash tables of one extract, loaded lazily on first use."""

    spark: SparkSession
    data_dir: str
    reader: Callable[[SparkSession, str, str], DataFrame] = read_table
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.reader(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def units(self) -> DataFrame:
        return self.table("units")

    @property
    def persons(self) -> DataFrame:
        return self.table("persons")

    @property
    def charges(self) -> DataFrame:
        return self.table("charges")

    @property
    def damages(self) -> DataFrame:
        return self.table("damages")

    @property
    def endorsements(self) -> DataFrame:
        return self.table("endorsements")

    @property
    def restrictions(self) -> DataFrame:
        return self.table("restrictions")

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}


def crash_tables(spark: SparkSession, data_dir: str) -> CrashTables:
    """Load the six crash tables of the extract stored under ``data_dir``."""
    return CrashTables(spark, data_dir)


def read_csv_extract(spark: SparkSession, extract_dir: str) -> CrashTables:
    """The crash tables of an extract delivered as text, ``<extract_dir>/<name>.csv`` for each table.

    Quotes inside a quoted field are doubled; spaces around fields are kept.  Columns have
    their declared types, and a table is only looked for once a query needs it.
    """

    def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
        return read_csv_table(spark, f"{folder.rstrip('/')}/{name}.csv", name, escape='"')

    return CrashTables(spark, extract_dir, read)


def read_feed_lines(spark: SparkSession, data_dir: str, name: str = "feed_lines") -> DataFrame:
    """A table of raw feed lines: file_name, line_no, line, arrived_at."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select("file_name", "line_no", "line", "arrived_at")


def write_keyed_table(df: DataFrame, key: str, path: str, partitions: int | None = None) -> None:
    """Write a table range-partitioned and sorted by ``key``.

    Each file then covers one contiguous key range and each parquet row group
    a narrower one, so a lookup by key reads only the files and row groups
    whose min/max statistics contain it.  ``path`` must not exist yet: the
    library never replaces data it did not write in the same run.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    df.repartitionByRange(n, key).sortWithinPartitions(key).write.parquet(path)


def write_ranged_table(df: DataFrame, key: str, path: str, parts: int | None = None) -> None:
    """Write a table for lookups by ``key``: every part holds one key range, listed beside the rows."""
    n = parts or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, key).withColumn("part", F.spark_partition_id())
    ranged.sortWithinPartitions("part", key).write.partitionBy("part").parquet(f"{path}/rows")
    rows = df.sparkSession.read.parquet(f"{path}/rows")
    rows.groupBy("part").agg(F.min(key).alias("low"), F.max(key).alias("high")).write.parquet(f"{path}/ranges")


def look_up(spark: SparkSession, path: str, key: str, wanted: DataFrame) -> DataFrame:
    """Rows of a table written by ``write_ranged_table`` whose key is in ``wanted``.

    Parts whose range holds none of the wanted keys are not read.  The driver
    sees the ranges only, one per part, never the keys.
    """
    ranges = spark.read.parquet(f"{path}/ranges").where("low IS NOT NULL").orderBy("low").collect()
    ids = wanted.select(key).where(F.col(key).isNotNull())
    found = []
    if ranges:
        place = F.size(F.filter(F.lit([r.low for r in ranges]), lambda low: low <= F.col(key)))
        high = F.get(F.lit([r.high for r in ranges]), F.col("place") - 1)
        hit = ids.select(key, place.alias("place")).where((F.col("place") > 0) & (F.col(key) <= high))
        found = [ranges[r.place - 1].part for r in hit.select("place").distinct().collect()]
    rows = spark.read.parquet(f"{path}/rows").where(F.col("part").isin(found)).drop("part")
    return rows.join(ids, key, "left_semi")
