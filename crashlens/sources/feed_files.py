"""Loading delivered crash feed files into the six typed tables.

Feed files land under ``<landing_dir>/<kind>/`` (any depth), one CSV text file
per delivery, first line a header.  Files are read line by line with the rules of
:mod:`crashlens.sources.feed`: fields bind by position to the declared schema, which is
never inferred.  The first line is skipped whatever it holds, also when it is
empty; every other line that isn't empty is a record, also one of spaces only.
Unparsable numbers become NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.feed import bind_fields, split_fields
from crashlens.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_records(spark: SparkSession, folder: str, kind: str, seen: Observation | None = None) -> DataFrame:
    """The records of all files under ``folder`` in the declared columns of ``kind``.

    A file is one row until it is cut into lines, so it must fit in a task's memory, as
    a day's extract does.  ``seen`` gets the number of ``files`` once the records are written.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    if seen is not None:
        files = files.observe(seen, F.count(F.lit(1)).alias("files"))
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n", -1)
    found = files.select(F.posexplode(lines).alias("place", "line")).where("place > 0 and line <> ''")
    return found.select(split_fields("line").alias("fields")).select(*bind_fields(F.col("fields"), kind))


def load_feed_files(spark: SparkSession, landing_dir: str, tables_dir: str) -> DataFrame:
    """Read every delivered file with its kind's schema and write the typed tables.

    The table of each kind present is written as parquet to
    ``<tables_dir>/<kind>`` with the declared column names, order and types.
    Returns one row per kind: table_name, files (deliveries read), records and
    null_crash_id (records whose first field is empty).  A folder is listed once, since
    the list of its files goes to the driver.
    """
    landing_dir = landing_dir.rstrip("/")
    tables_dir = tables_dir.rstrip("/")
    parts = []
    for kind in TABLE_NAMES:
        folder = f"{landing_dir}/{kind}"
        if not _exists(spark, folder):
            continue
        seen = Observation()
        read_records(spark, folder, kind, seen).write.parquet(f"{tables_dir}/{kind}")
        files = seen.get.get("files", 0)
        if files:
            parts.append(
                spark.read.schema(TABLE_SCHEMAS[kind]).parquet(f"{tables_dir}/{kind}").agg(
                    F.lit(kind).alias("table_name"),
                    F.lit(files).cast("bigint").alias("files"),
                    F.count(F.lit(1)).alias("records"),
                    F.count_if(F.col("CRASH_ID").isNull()).alias("null_crash_id"),
                )
            )
    if not parts:
        return spark.createDataFrame([], "table_name string, files bigint, records bigint, null_crash_id bigint")
    return reduce(DataFrame.unionByName, parts)
