"""Structured Streaming jobs over arriving crash records and feed files.

Every job follows the same pattern:

* the source is a streaming DataFrame (files landing in a folder, read with
  a declared schema; any other streaming source works the same way);
* state that must survive restarts - running sums, lines already seen - is
  kept by Spark's own stateful operators in the query's checkpoint folder;
* the sink is ``foreachBatch`` writing one folder per batch id (see
  :mod:`crashlens.streaming.batch_log`), so a batch replayed after a restart
  replaces its own output instead of adding to it.

Together these make each job exactly-once: stopping and restarting anywhere
gives the same final tables.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from crashlens.functions.columns import is_speeding_charge
from crashlens.operators.merge import latest_per_key, upsert
from crashlens.sources import feed as feedlib
from crashlens.sources.schemas import PERSON_KEY, TABLE_NAMES, TABLE_SCHEMAS, UNIT_KEY
from crashlens.streaming.batch_log import read_batches, write_batch

FEED_LINE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("arrived_at", TimestampType()),
])

WINNER_ORDER = ["arrived_at", "file_name", "line_no"]


def read_landing(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """A stream of the parquet files landing in ``folder``, oldest first; a backlog is taken in large batches."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _start(
    stream: DataFrame, sink: Callable, checkpoint_dir: str, output_mode: str, available_now: bool, state_parts: int | None = None
) -> StreamingQuery:
    """Start the job.  ``state_parts`` bounds the parts of a state with few keys, each of which costs every batch a task."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    conf, name = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(name)
    try:
        # A query keeps the settings that it was started with.
        conf.set(name, str(min(int(usual), state_parts or int(usual))))
        return writer.start()
    finally:
        conf.set(name, usual)


# Speeding charges per driver licence state -------------------------------------------------

STATE_COUNTS_SCHEMA = StructType([StructField("DRVR_LIC_STATE_ID", StringType()), StructField("count", LongType())])


def person_state_weights(persons: DataFrame) -> DataFrame:
    """Persons rows per (person key, licence state): how much one charge of that person adds."""
    keyed = persons.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull() & F.col("PRSN_NBR").isNotNull())
    return keyed.groupBy(*PERSON_KEY, "DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("_rows"))


def speeding_state_counts(charges: DataFrame, weights: DataFrame) -> DataFrame:
    """Running count of speeding charge / person pairs per licence state (stream-static join)."""
    speeding = charges.where(is_speeding_charge("CHARGE")).select(*PERSON_KEY)
    paired = speeding.join(weights, PERSON_KEY)
    return paired.groupBy("DRVR_LIC_STATE_ID").agg(F.sum("_rows").cast("bigint").alias("count"))


def bucketed_person_weights(persons: DataFrame, table_dir: str, buckets: int | None = None) -> DataFrame:
    """The per-(person key, state) weights as a table bucketed and sorted by person key.

    Written once to ``table_dir``; a later call (a restarted stream) registers
    the files already there.  Because the table is bucketed on the join key,
    each micro-batch of charges is shuffled into the table's buckets and the
    static side is joined where it lies, never re-shuffled.
    """
    spark = persons.sparkSession
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # The folder's name keeps the number of buckets, its marker tells that the write ended.
    stored = [p.getPath() for p in fs.listStatus(root)] if fs.exists(root) else []
    complete = sorted(p.getName() for p in stored if p.getName().startswith("buckets=") and fs.exists(hadoop_path(p, "_SUCCESS")))
    folder = complete[0] if complete else f"buckets={buckets or spark.sparkContext.defaultParallelism}-{uuid.uuid4().hex[:12]}"
    path = f"{table_dir.rstrip('/')}/{folder}"
    name = f"person_state_weights_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
    keys = ", ".join(PERSON_KEY)
    if not complete:
        (
            person_state_weights(persons)
            .write.bucketBy(int(folder[8:].split("-")[0]), *PERSON_KEY)
            .sortBy(*PERSON_KEY)
            .option("path", path)
            .saveAsTable(name)
        )
    elif not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} "
            "(CRASH_ID STRING, UNIT_NBR INT, PRSN_NBR INT, DRVR_LIC_STATE_ID STRING, _rows BIGINT) "
            f"USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {int(folder[8:].split('-')[0])} BUCKETS LOCATION '{path}'"
        )
    return spark.table(name)


def start_speeding_state_counts(
    charges: DataFrame,
    persons: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    buckets: int | None = None,
) -> StreamingQuery:
    """Keep per-state speeding counts current as charges arrive.

    The static persons side is reduced once to one row per (person key,
    state) and stored bucketed by person key under ``<out_dir>/weights``, so
    micro-batches join against a compact table that is never re-shuffled.
    The stored weights are the persons table as of the first start.
    """
    weights = bucketed_person_weights(persons, f"{out_dir.rstrip('/')}/weights", buckets)
    counts = speeding_state_counts(charges, weights)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir.rstrip('/')}/counts", batch_id)

    # One sum per licence state is kept.
    cores = charges.sparkSession.sparkContext.defaultParallelism
    return _start(counts, sink, checkpoint_dir, "complete", available_now, cores)


def latest_batch(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """Rows of the most recent batch of a complete-mode output."""
    rows = read_batches(spark, out_dir, schema)
    last = rows.agg(F.max("batch_id").alias("_last"))
    return rows.join(last, rows["batch_id"] == last["_last"]).select(*schema.fieldNames())


def speeding_state_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final per-state counts.  Columns: DRVR_LIC_STATE_ID, count."""
    return latest_batch(spark, f"{out_dir.rstrip('/')}/counts", STATE_COUNTS_SCHEMA)


# Male fatality alerts ---------------------------------------------------------------------

ALERT_SCHEMA = StructType([StructField("CRASH_ID", StringType()), StructField("male_deaths", LongType())])


def male_death_sums(persons: DataFrame) -> DataFrame:
    """Running male deaths per crash over arriving person rows."""
    dead = persons.where(
        (F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > 0) & F.col("CRASH_ID").isNotNull()
    )
    return dead.groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").cast("bigint").alias("male_deaths"))


def start_male_fatality_alerts(
    persons: DataFrame, out_dir: str, checkpoint_dir: str, threshold: int = 2, available_now: bool = True
) -> StreamingQuery:
    """Alert once per crash when its male deaths first exceed ``threshold``.

    Running sums live in the streaming aggregation's state.  Each batch
    writes the crashes over the threshold whose sum changed (``running``) and,
    among them, those never alerted in an earlier batch (``alerts``); a replayed
    batch only looks at earlier batches, so it rewrites the same alerts.
    """
    sums = male_death_sums(persons)
    spark = persons.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The few rows left would otherwise be spread over as many tasks as the state has parts.
        over = batch.where(F.col("male_deaths") > threshold).coalesce(spark.sparkContext.defaultParallelism).persist()
        write_batch(over, f"{out_dir}/running", batch_id)
        earlier = read_batches(spark, f"{out_dir}/alerts", ALERT_SCHEMA, before=batch_id).select("CRASH_ID")
        write_batch(over.join(earlier, "CRASH_ID", "left_anti"), f"{out_dir}/alerts", batch_id)
        over.unpersist()

    return _start(sums, sink, checkpoint_dir, "update", available_now)


def male_fatality_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts as raised: one row per crash with the batch that raised it."""
    return read_batches(spark, f"{out_dir}/alerts", ALERT_SCHEMA).withColumnRenamed("batch_id", "alert_batch")


def male_fatality_alerts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerted crashes with their male deaths over the whole stream.  Columns: CRASH_ID, male_deaths."""
    running = read_batches(spark, f"{out_dir}/running", ALERT_SCHEMA)
    return running.groupBy("CRASH_ID").agg(F.max("male_deaths").alias("male_deaths"))


# Feed ingestion ---------------------------------------------------------------------------

QUARANTINE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("arrived_at", TimestampType()),
    StructField("table_name", StringType()),
    StructField("status", StringType()),
    StructField("line", StringType()),
])

SEEN_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType())])


def checked_lines(feed: DataFrame) -> DataFrame:
    """Data lines with kind, fields and status."""
    lines = feedlib.data_lines(feed)
    return lines.withColumn("status", feedlib.line_status(F.col("table_name"), F.col("fields"), F.col("line")))


def start_feed_ingest(
    feed: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    redelivery_horizon: str | None = None,
) -> StreamingQuery:
    """Apply every feed data line once: ok records to the typed tables, the rest to quarantine.

    A line is identified by (file_name, line_no) and judged by its earliest delivery,
    also where one batch holds several.  ``<out_dir>/seen`` lists the lines that each batch
    brought, so redelivered files add nothing, across restarts too; a replayed batch only
    looks at earlier ones.
    Typed tables land in ``<out_dir>/tables/<kind>`` and defective lines in
    ``<out_dir>/quarantine``.

    By default every line ever seen stays listed, since a file may be delivered
    again at any time.  When redeliveries are known to arrive within a bounded delay, pass
    it as ``redelivery_horizon`` (for example ``"30 days"``): lines are then remembered in the
    stream's state, only that long after their arrival, and what is kept stops growing with the
    history of the feed.  Deliveries of one file must then come in batches of their own, or either may count.
    """
    data = feed.where(F.col("line_no") > 1)
    if redelivery_horizon:
        data = data.withWatermark("arrived_at", redelivery_horizon).dropDuplicatesWithinWatermark(["file_name", "line_no"])

    def new_lines(batch: DataFrame, batch_id: int) -> DataFrame:
        if redelivery_horizon:
            return batch
        seen = read_batches(batch.sparkSession, f"{out_dir}/seen", SEEN_SCHEMA, before=batch_id)
        seen = seen.select(F.col("file_name").alias("seen_file"), F.col("line_no").alias("seen_line"))
        known = F.col("file_name").eqNullSafe(F.col("seen_file")) & (F.col("line_no") == F.col("seen_line"))
        return feedlib.first_deliveries(batch).join(seen, known, "left_anti")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = checked_lines(new_lines(batch, batch_id)).coalesce(batch.sparkSession.sparkContext.defaultParallelism).persist()
        for kind in TABLE_NAMES:
            ok = batch.where((F.col("table_name") == kind) & (F.col("status") == "ok"))
            write_batch(ok.select(*feedlib.bind_fields(F.col("fields"), kind)), f"{out_dir}/tables/{kind}", batch_id)
        bad = batch.where(F.col("status") != "ok").select(*QUARANTINE_SCHEMA.fieldNames())
        write_batch(bad, f"{out_dir}/quarantine", batch_id)
        if not redelivery_horizon:
            write_batch(batch.select(*SEEN_SCHEMA.fieldNames()), f"{out_dir}/seen", batch_id)
        batch.unpersist()

    return _start(data, sink, checkpoint_dir, "append", available_now)


def feed_ingest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines applied per kind so far.  Columns: table_name, lines, ok_lines, quarantined."""
    parts = [
        read_batches(spark, f"{out_dir}/tables/{kind}", TABLE_SCHEMAS[kind]).select(
            F.lit(kind).alias("table_name"), F.lit(1).alias("_ok")
        )
        for kind in TABLE_NAMES
    ]
    quarantined = read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)
    parts.append(quarantined.select("table_name", F.lit(0).alias("_ok")))
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    return lines.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_ok") == 1).alias("ok_lines"),
        F.count_if(F.col("_ok") == 0).alias("quarantined"),
    )


# Units upsert -----------------------------------------------------------------------------

UNIT_COLUMNS = [f.name for f in TABLE_SCHEMAS["units"].fields]
CORRECTION_SCHEMA = StructType([
    StructField("arrived_at", TimestampType()),
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    *TABLE_SCHEMAS["units"].fields,
])


def start_units_upsert(
    feed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Merge unit records from arriving feed files, latest arrival winning per unit key.

    Each batch stores its valid records with the arrival, file and line that rank
    them in ``<out_dir>/corrections``, and its defective lines in
    ``<out_dir>/quarantine``.  :func:`current_units` judges each line by its first
    arrival, which only the whole history tells, so batch boundaries, replays and
    redelivered files never change the table, even where a later delivery mends a bad line.
    """
    units_lines = feed.where((feedlib.file_kind("file_name") == "units") & (F.col("line_no") > 1))
    spark = feed.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = checked_lines(feedlib.first_deliveries(batch)).coalesce(spark.sparkContext.defaultParallelism).persist()
        records = batch.where(F.col("status") == "ok").select(
            *feedlib.PROVENANCE, *feedlib.bind_fields(F.col("fields"), "units")
        )
        write_batch(records.select(*CORRECTION_SCHEMA.fieldNames()), f"{out_dir}/corrections", batch_id)
        bad = batch.where(F.col("status") != "ok").select(*QUARANTINE_SCHEMA.fieldNames())
        write_batch(bad, f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    return _start(units_lines, sink, checkpoint_dir, "append", available_now)


def current_units(spark: SparkSession, base_units: DataFrame, out_dir: str) -> DataFrame:
    """The units table with every correction applied so far (all 37 declared columns)."""
    corrections = read_batches(spark, f"{out_dir}/corrections", CORRECTION_SCHEMA).withColumn("valid", F.lit(True))
    rejected = read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).select("file_name", "line_no", "arrived_at", F.lit(False).alias("valid"))
    every = corrections.drop("batch_id").unionByName(rejected, allowMissingColumns=True)
    record = F.min(F.struct("arrived_at", "valid", *UNIT_COLUMNS)).alias("first")
    lines = every.groupBy("file_name", "line_no").agg(record).select("file_name", "line_no", "first.*").where("valid")
    winners = latest_per_key(lines, UNIT_KEY, WINNER_ORDER, UNIT_COLUMNS)
    return upsert(base_units.select(*UNIT_COLUMNS), winners, UNIT_KEY)
