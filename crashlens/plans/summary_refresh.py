"""Tables and crash summaries brought up to date with the feed.

Crash summaries are kept current without reading the crash tables again.  Beside the
summaries the folder holds members: how many rows, and deaths, each unit and person adds
to its crash.  A step of the feed looks up the members that its lines restate,
turns the difference into signed changes, adds those up by crash and writes new
summaries for these crashes only.  Every step writes to its own part of the
tables and reads earlier parts alone, so a step that broke off can be repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.operators.joins import with_match
from crashlens.operators.merge import latest_per_key
from crashlens.plans.breakdowns import crash_summary
from crashlens.plans.feed_jobs import WINNER_ORDER, feed_upsert, write_quarantine
from crashlens.plans.report import labelled_answers
from crashlens.plans.unit_versions import utc_year, whole_feed
from crashlens.session import new_work_dir
from crashlens.sources.feed import applicable_records, first_deliveries, of_kind, valid_records
from crashlens.sources.schemas import PERSON_KEY, TABLE_NAMES, TABLE_SCHEMAS
from crashlens.sources.tables import CrashTables, crash_tables
from crashlens.storage import stored
from crashlens.streaming.batch_log import read_batches, write_batch

COUNTS = ["units_rows", "distinct_units", "persons_rows", "deaths", "charges_rows", "damages_rows"]
SUMMARY = reduce(lambda schema, c: schema.add(c, "long"), COUNTS, StructType().add("CRASH_ID", "string"))
#: A unit is a member without a person number.  ``newest`` ranks the record that holds; rows of the crash tables have none.
MEMBER = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
NEWEST = StructType().add("arrived_at", "timestamp").add("file_name", "string").add("line_no", "long")
MEMBERS = StructType().add("CRASH_ID", "string").add("UNIT_NBR", "integer").add("PRSN_NBR", "integer")
MEMBERS = MEMBERS.add("rows", "long").add("deaths", "long").add("newest", NEWEST)
NO_PERSON = -1


def refreshed_tables(tables: CrashTables, feed: DataFrame, delivered_once: bool = False) -> dict[str, DataFrame]:
    """The six crash tables with the feed's valid records.

    Units and persons are merged by their keys.  The other tables have no key to merge
    by and gain every valid line once.  ``delivered_once`` says that ``feed`` lists each line at its first arrival only.
    """
    first = feed if delivered_once else first_deliveries(feed)
    refreshed = {kind: feed_upsert(tables.table(kind), feed, kind, delivered_once) for kind in ("units", "persons")}
    for kind in TABLE_NAMES[2:]:
        columns = TABLE_SCHEMAS[kind].fieldNames()
        refreshed[kind] = tables.table(kind).select(*columns).union(valid_records(of_kind(first, kind), kind).select(*columns))
    return refreshed


def answers_after_feed(tables: CrashTables, feed: DataFrame, out_dir: str) -> DataFrame:
    """The answers to the crash questions after the feed, from the refreshed tables written to ``out_dir``.

    Rejected lines go to the quarantine table there.  Columns as in ``report.labelled_answers``.
    """
    # In the order of file names, so that each kind's lines lie together and are read without the others.
    feed = stored(first_deliveries(feed).sortWithinPartitions("file_name"), "feed-lines")
    for kind, table in refreshed_tables(tables, feed, delivered_once=True).items():
        table.write.parquet(f"{out_dir}/{kind}.parquet")
    write_quarantine(feed, out_dir)
    return labelled_answers(crash_tables(tables.spark, out_dir))


def store_summaries(tables: CrashTables, summary_dir: str) -> None:
    """Write the summaries of all crashes, and what each unit and person adds to them, as step 0."""
    write_batch(crash_summary(tables.units, tables.persons, tables.charges, tables.damages), f"{summary_dir}/summaries", 0)
    units = tables.units.select("CRASH_ID", "UNIT_NBR", F.lit(NO_PERSON).alias("PRSN_NBR"), F.lit(0).alias("DEATH_CNT"))
    rows = units.union(tables.persons.select(*MEMBER, "DEATH_CNT"))
    whole = reduce(Column.__and__, (F.col(c).isNotNull() for c in MEMBER))
    members = rows.where(whole).groupBy(*MEMBER).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).alias("deaths"))
    write_batch(members.withColumn("newest", F.lit(None).cast(NEWEST)), f"{summary_dir}/members", 0)


def _current(spark: SparkSession, path: str, schema: StructType, key: list[str], before: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """The last stored row of each key, of all or of those in ``only``."""
    rows = read_batches(spark, path, schema, before)
    if only is not None:
        rows = with_match(rows, only, key)
    last = rows.groupBy(*key).agg(F.max_by(F.struct(*schema.fieldNames()), "batch_id").alias("row"))
    return last.select("row.*")


def refresh_summaries(spark: SparkSession, summary_dir: str, lines: DataFrame, step: int) -> None:
    """Apply feed lines that no earlier step had, each given once, to the stored summaries.

    ``step`` numbers the calls from 1.  Repeating the last one changes nothing.
    """
    units = applicable_records(lines, "units").withColumn("PRSN_NBR", F.lit(NO_PERSON)).withColumn("DEATH_CNT", F.lit(0))
    persons = applicable_records(lines, "persons")
    columns = [*WINNER_ORDER, *MEMBER, "DEATH_CNT"]
    winners = latest_per_key(units.select(*columns).union(persons.select(*columns)), MEMBER, WINNER_ORDER, [*WINNER_ORDER, "DEATH_CNT"])
    newest = F.struct("arrived_at", "file_name", F.col("line_no").cast("long").alias("line_no")).cast(NEWEST)
    winners = stored(winners.select(*MEMBER, F.coalesce("DEATH_CNT", F.lit(0)).cast("long").alias("deaths"), newest.alias("newest")), "restated")

    held = _current(spark, f"{summary_dir}/members", MEMBERS, MEMBER, step, winners)
    held = held.select(*MEMBER, F.col("rows").alias("had"), F.col("deaths").alias("died"), F.col("newest").alias("since"))
    restated = winners.join(held, MEMBER, "left").where("since is null or newest > since")
    restated = stored(restated.withColumn("had", F.coalesce("had", F.lit(0))).withColumn("died", F.coalesce("died", F.lit(0))), "restated")

    is_unit, zero = F.col("PRSN_NBR") == NO_PERSON, F.lit(0)
    rows = 1 - F.col("had")
    changes = restated.select(
        "CRASH_ID", F.when(is_unit, rows).otherwise(0), F.when(is_unit & (F.col("had") == 0), 1).otherwise(0),
        F.when(is_unit, 0).otherwise(rows), F.col("deaths") - F.col("died"), zero, zero,
    )
    changes = changes.union(valid_records(lines, "charges").select("CRASH_ID", zero, zero, zero, zero, F.lit(1), zero))
    changes = changes.union(valid_records(lines, "damages").select("CRASH_ID", zero, zero, zero, zero, zero, F.lit(1)))
    changes = changes.toDF("CRASH_ID", *COUNTS).groupBy("CRASH_ID").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])
    changes = stored(changes, "summary-changes")
    before = _current(spark, f"{summary_dir}/summaries", SUMMARY, ["CRASH_ID"], step, changes)
    after = before.union(changes).groupBy("CRASH_ID").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])

    write_batch(restated.select(*MEMBER, F.lit(1).cast("long").alias("rows"), "deaths", "newest"), f"{summary_dir}/members", step)
    write_batch(after, f"{summary_dir}/summaries", step)


def stored_summaries(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The current summary of every crash, with the columns of ``crash_summary``."""
    return _current(spark, f"{summary_dir}/summaries", SUMMARY, ["CRASH_ID"])


def answers_after_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers_after_feed(crash_tables(spark, data_dir), whole_feed(spark, data_dir), new_work_dir(spark, "refreshed-tables"))


def crash_summary_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summaries after the whole feed, applied year by year of arrival."""
    path = new_work_dir(spark, "crash-summaries")
    store_summaries(crash_tables(spark, data_dir), path)
    lines = stored(first_deliveries(whole_feed(spark, data_dir)).withColumn("year", utc_year(F.col("arrived_at"))), "feed-lines")
    for step, row in enumerate(lines.select("year").distinct().orderBy("year").collect(), 1):
        refresh_summaries(spark, path, lines.where(F.col("year") == row.year).drop("year"), step)
    return stored_summaries(spark, path)
