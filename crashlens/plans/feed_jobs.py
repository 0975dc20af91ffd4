"""Batch jobs over the raw crash feed: typed scans, validation, upserts and arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.merge import latest_per_key, upsert
from crashlens.sources import feed as feedlib
from crashlens.sources.schemas import TABLE_KEYS, TABLE_SCHEMAS
from crashlens.sources.tables import crash_tables, read_feed_lines
from crashlens.storage import stored

# Order deciding the winning record of a key: latest arrival, then file name, then line number.
WINNER_ORDER = ["arrived_at", "file_name", "line_no"]


def csv_typed_scan(feed: DataFrame, kind: str = "charges") -> DataFrame:
    """Every data line of one kind's files parsed into its declared columns, with its source.

    For charges the columns are file_name, line_no, arrived_at, CRASH_ID,
    UNIT_NBR, PRSN_NBR, CHARGE, CITATION_NBR.
    """
    return feedlib.typed_lines(feed, kind)


def feed_line_validation(feed: DataFrame) -> DataFrame:
    """Status of every delivered data line: 'ok' or its first defect.

    Columns: file_name, line_no, arrived_at, table_name, status.
    """
    return feedlib.validate_lines(feed)


def write_quarantine(feed: DataFrame, out_dir: str) -> None:
    """Write the defective data lines, with status and source, as the quarantine table."""
    feedlib.quarantine(feed).write.partitionBy("table_name").parquet(f"{out_dir}/quarantine")


def feed_upsert(base: DataFrame, feed: DataFrame, kind: str, delivered_once: bool = False) -> DataFrame:
    """Merge the feed's valid records of one kind into its base table, latest arrival winning per key.

    Base rows whose key has no winner stay as they are (repeats and NULL-key
    rows included); each key with a winner appears once with the winner's
    values.  Each line counts only at its first arrival, so delivering a file again
    changes nothing, even after a newer correction of the same key.

    The winners are stored in the shared work folder first: the merge reads them
    twice, and the feed's text is parsed once.  ``delivered_once`` as in ``feed_winners``.
    """
    columns = [f.name for f in TABLE_SCHEMAS[kind].fields]
    return upsert(base.select(*columns), stored(feed_winners(feed, kind, delivered_once), "feed-winners"), TABLE_KEYS[kind])


def feed_winners(feed: DataFrame, kind: str, delivered_once: bool = False) -> DataFrame:
    """The winning valid record per key among the feed lines of one kind.

    ``delivered_once`` says that ``feed`` lists each line at its first arrival only, so these aren't looked for again.
    """
    columns = [f.name for f in TABLE_SCHEMAS[kind].fields]
    lines = feedlib.of_kind(feed, kind)
    records = feedlib.applicable_records(lines if delivered_once else feedlib.first_deliveries(lines), kind)
    return latest_per_key(records, TABLE_KEYS[kind], WINNER_ORDER, columns)


def units_feed_upsert(units: DataFrame, feed: DataFrame) -> DataFrame:
    """The units table with the feed's corrected and new unit records merged in."""
    return feed_upsert(units, feed, "units")


def persons_feed_upsert(persons: DataFrame, feed: DataFrame) -> DataFrame:
    """The persons table with the feed's corrected and new person records merged in."""
    return feed_upsert(persons, feed, "persons")


def _versions(spark: SparkSession, table_dir: str, complete: bool = True) -> list[int]:
    """Numbers of the stored versions, in order; without ``complete`` also of those whose write broke off."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [status.getPath() for status in fs.listStatus(path)]
    if complete:
        found = [p for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(int(p.getName()[2:]) for p in found if p.getName().startswith("v=") and p.getName()[2:].isdigit())


def rewrite_table(spark: SparkSession, merged: DataFrame, table_dir: str) -> DataFrame:
    """Write a merged table as the new version of the table stored at ``table_dir``.

    A table folder holds numbered versions (``v=0``, ``v=1`` ...); the merged rows
    are written as the next version and readers take the highest complete one (its
    ``_SUCCESS`` marker is written last), so a write that dies leaves the current
    version as it was.  Returns the table
    as read back from its new version.
    """
    target = f"{table_dir.rstrip('/')}/v={max(_versions(spark, table_dir, complete=False), default=-1) + 1}"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.schema(merged.schema).parquet(target)


def read_current_version(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The highest-numbered complete version of a versioned table folder."""
    versions = _versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no table versions under {table_dir}")
    return spark.read.schema(schema).parquet(f"{table_dir.rstrip('/')}/v={versions[-1]}")


def apply_feed(
    spark: SparkSession, kind: str, table_dir: str, feed: DataFrame, quarantine_dir: str, delivered_once: bool = False
) -> DataFrame:
    """Merge the feed into the stored table of ``kind`` and quarantine its bad lines.

    Reads the table's current version, writes the merged rows as its next
    version and the feed's defective lines of that kind to ``quarantine_dir``.
    Returns the new version.  ``delivered_once`` as in ``feed_winners``.
    """
    schema = TABLE_SCHEMAS[kind]
    base = read_current_version(spark, table_dir, schema)
    # The winners feed both the anti-join and the union; materialising them once
    # in the checkpoint folder parses the feed lines a single time.
    winners = feed_winners(feed, kind, delivered_once).checkpoint()
    merged = upsert(base.select(*schema.fieldNames()), winners, TABLE_KEYS[kind])
    current = rewrite_table(spark, merged, table_dir)
    # After the table, so that repeating a failed merge stores its bad lines once.
    bad = feedlib.quarantine(feed).where(F.col("table_name") == kind)
    bad.write.mode("append").parquet(quarantine_dir)
    return current


def feed_lateness_by_day(feed: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Files, lines and late lines per table kind and extract date.

    Each data line counts once, at its first arrival.  A line is late when it
    arrives at or after 00:00 UTC ``late_after_days`` days after its extract date.
    Columns: table_name, extract_date, files, lines, late_lines.
    """
    first = feedlib.first_deliveries(feed.where(F.col("line_no") > 1))
    dated = first.select(
        "file_name",
        feedlib.file_kind("file_name").alias("table_name"),
        feedlib.extract_date("file_name").alias("extract_date"),
        "arrived_at",
    )
    deadline = (F.unix_date(F.col("extract_date")).cast("bigint") + late_after_days) * 86400
    late = F.unix_seconds(F.col("arrived_at")) >= deadline
    per_file = dated.groupBy("table_name", "extract_date", "file_name").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(late).alias("_late")
    )
    return per_file.groupBy("table_name", "extract_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_late").cast("bigint").alias("late_lines"),
    )


def weekly_deaths_trend(feed: DataFrame, weeks_before: int = 8) -> DataFrame:
    """Deaths reported by the feed per week, beside the mean of the weeks before.

    Each person counts once, with the record that wins the merge, in the week
    (from Monday) of the extract date of that record's file.  Weeks without any
    record are listed with zeros; the first ``weeks_before`` weeks have no baseline.
    Columns: week, persons, deaths, baseline.
    """
    lines = feedlib.first_deliveries(feed.where(feedlib.file_kind("file_name") == "persons"))
    records = feedlib.applicable_records(lines, "persons")
    winners = latest_per_key(records, TABLE_KEYS["persons"], WINNER_ORDER, ["file_name", "DEATH_CNT"])
    counted = (
        winners.groupBy(F.trunc(feedlib.extract_date("file_name"), "week").alias("since"))
        .agg(F.count(F.lit(1)).alias("persons"), F.sum(F.greatest("DEATH_CNT", F.lit(0))).alias("deaths"))
        .where("since is not null")
    )
    # From here on there is one row per calendar week, however large the feed.
    until = F.coalesce(F.date_sub(F.lead("since").over(Window.orderBy("since")), 7), F.col("since"))
    filled = counted.withColumn("until", until).select(
        F.explode(F.sequence("since", "until", F.expr("interval 7 days"))).alias("week"), "since", "persons", "deaths"
    )
    own = F.col("week") == F.col("since")
    weeks = filled.select("week", *[F.when(own, F.col(c)).otherwise(0).cast("bigint").alias(c) for c in ("persons", "deaths")])
    before = Window.orderBy("week").rowsBetween(-weeks_before, -1)
    baseline = F.when(F.count("deaths").over(before) == weeks_before, F.avg("deaths").over(before))
    return weeks.select("week", "persons", "deaths", baseline.alias("baseline"))


def weekly_deaths_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_deaths_trend(read_feed_lines(spark, data_dir))


def csv_typed_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_typed_scan(read_feed_lines(spark, data_dir), "charges")


def feed_line_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_line_validation(read_feed_lines(spark, data_dir))


def units_feed_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return units_feed_upsert(crash_tables(spark, data_dir).units, read_feed_lines(spark, data_dir))


def persons_feed_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons_feed_upsert(crash_tables(spark, data_dir).persons, read_feed_lines(spark, data_dir))


def feed_lateness_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_lateness_by_day(read_feed_lines(spark, data_dir))
