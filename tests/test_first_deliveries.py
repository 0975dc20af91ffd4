"""A line counts as its earliest delivery has it, in one batch and across batches; files are loaded line by line."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone
from pathlib import Path

import pytest

from crashlens.plans.feed_jobs import units_feed_upsert
from crashlens.sources.feed import quarantine, valid_records
from crashlens.sources.feed_files import load_feed_files, read_records
from crashlens.sources.schemas import UNITS
from crashlens.streaming import jobs
from tests.conftest import as_bag


def unit(crash: str, deaths: str) -> str:
    return ",".join({"CRASH_ID": crash, "UNIT_NBR": "1", "DEATH_CNT": deaths}.get(n, "") for n in UNITS.fieldNames())


# A made-up file delivered twice: line 2 is mended by the second delivery, line 3 spoilt.
FIRST = [("units_1.csv", 2, unit("a", "2.0")), ("units_1.csv", 3, unit("b", "1")), ("units_1.csv", 4, "")]
SECOND = [("units_1.csv", 2, unit("a", "2")), ("units_1.csv", 3, "b,x"), ("units_1.csv", 4, unit("c", "1"))]


def delivery(spark, lines, day):
    rows = [(*line, datetime(2024, 1, day, tzinfo=timezone.utc)) for line in lines]
    return spark.createDataFrame(rows, jobs.FEED_LINE_SCHEMA).coalesce(1)


@pytest.mark.parametrize("together", [True, False])
def test_streams_judge_the_first_delivery(spark, together):
    work = tempfile.mkdtemp(prefix="crashlens-first-")
    first, second = delivery(spark, FIRST, 1), delivery(spark, SECOND, 5)
    for part in [second.union(first)] if together else [first, second]:
        part.coalesce(1).write.mode("append").parquet(f"{work}/landing")
        feed = jobs.read_landing(spark, f"{work}/landing", jobs.FEED_LINE_SCHEMA)
        jobs.start_feed_ingest(feed, f"{work}/ingest", f"{work}/ingest-ckpt").awaitTermination()
        jobs.start_units_upsert(feed, f"{work}/units", f"{work}/units-ckpt").awaitTermination()
    assert [tuple(r) for r in jobs.feed_ingest_totals(spark, f"{work}/ingest").collect()] == [("units", 3, 1, 2)]
    # No line stays in the memory of the stream.
    assert not Path(f"{work}/ingest-ckpt/state").exists()
    base = spark.createDataFrame([], UNITS)
    expected = as_bag(tuple(r) for r in units_feed_upsert(base, first.union(second)).collect())
    assert expected.total() == 1
    assert as_bag(tuple(r) for r in jobs.current_units(spark, base, f"{work}/units").collect()) == expected


def test_files_are_loaded_line_by_line(spark):
    work = Path(tempfile.mkdtemp(prefix="crashlens-landing-"))
    (work / "landing/damages").mkdir(parents=True)
    # Made-up files: an empty header, lines of spaces, quoted commas, an empty line, and a header alone.
    (work / "landing/damages/1.csv").write_text('\n7,FENCE\n   \n\n8,"POLE, WOOD"\n,\n')
    (work / "landing/damages/2.csv").write_text("   \r\n9,GATE\r\n")
    (work / "landing/damages/3.csv").write_text("CRASH_ID,DAMAGED_PROPERTY")
    found = as_bag(tuple(r) for r in read_records(spark, f"{work}/landing/damages", "damages").collect())
    assert found == as_bag([("7", "FENCE"), ("   ", None), ("8", "POLE, WOOD"), (None, None), ("9", "GATE")])
    totals = load_feed_files(spark, f"{work}/landing", f"{work}/tables").collect()
    assert [tuple(r) for r in totals] == [("damages", 3, 5, 1)]


def test_a_landing_folder_is_listed_once(spark):
    work = Path(tempfile.mkdtemp(prefix="crashlens-landing-"))
    for day in range(41):  # More folders than are listed without tasks.
        (work / f"landing/damages/{day}").mkdir(parents=True)
        (work / f"landing/damages/{day}/made-up.csv").write_text("header\n7,FENCE\n")
    context, group = spark.sparkContext, f"load-{work.name}"
    context.setJobGroup(group, "load")
    totals = load_feed_files(spark, f"{work}/landing", f"{work}/tables").collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    assert [tuple(r) for r in totals] == [("damages", 41, 41, 0)]
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert [s.numTasks for s in stages if s].count(41) == 1


def test_a_filter_on_the_fields_does_not_cut_the_line_again(spark):
    feed = delivery(spark, FIRST, 1).repartition(1)
    for checked in (valid_records(feed, "units"), quarantine(feed)):
        assert checked._jdf.queryExecution().optimizedPlan().toString().count("split(line") == 1
