"""Tables written by the jobs: feed merges as new versions, quarantine, orphans, keyed summaries."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from crashlens.plans import breakdowns, feed_jobs, quality
from crashlens.sources.schemas import UNITS
from crashlens.sources.tables import crash_tables, read_feed_lines
from tests.conftest import as_bag, sf_dir


def test_apply_feed_writes_next_version_and_quarantine(spark):
    d = sf_dir("sf0.001")
    t = crash_tables(spark, d)
    feed = read_feed_lines(spark, d)
    work = tempfile.mkdtemp(prefix="crashlens-apply-")
    t.units.write.parquet(f"{work}/units/v=0")
    merged = feed_jobs.apply_feed(spark, "units", f"{work}/units", feed, f"{work}/quarantine")
    expected = feed_jobs.units_feed_upsert(t.units, feed)
    assert as_bag(tuple(r) for r in merged.collect()) == as_bag(tuple(r) for r in expected.collect())
    current = feed_jobs.read_current_version(spark, f"{work}/units", UNITS)
    assert current.count() == expected.count()
    assert spark.read.parquet(f"{work}/units/v=0").count() == t.units.count()
    bad = spark.read.parquet(f"{work}/quarantine")
    assert bad.where(F.col("status") == "ok").count() == 0
    assert bad.count() == feed_jobs.feed_line_validation(feed).where(
        (F.col("table_name") == "units") & (F.col("status") != "ok")
    ).count()


def test_orphan_tables_and_keyed_summary(spark):
    d = sf_dir("sf0.001")
    t = crash_tables(spark, d)
    work = tempfile.mkdtemp(prefix="crashlens-dq-")
    quality.write_orphan_tables(t.persons, t.units, t.charges, work)
    orphan_rows = spark.read.parquet(f"{work}/orphan_persons")
    assert orphan_rows.count() == quality.orphan_persons(t.persons, t.units).agg(F.sum("rows")).first()[0]
    summary = breakdowns.crash_summary(t.units, t.persons, t.charges, t.damages)
    breakdowns.write_crash_summary(summary, f"{work}/crash_summary")
    stored = spark.read.parquet(f"{work}/crash_summary")
    assert as_bag(tuple(r) for r in stored.collect()) == as_bag(tuple(r) for r in summary.collect())
    # Every file holds one contiguous, sorted key range.
    per_file = stored.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.min("CRASH_ID").alias("lo"), F.max("CRASH_ID").alias("hi")
    ).orderBy("lo").collect()
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi < b.lo
