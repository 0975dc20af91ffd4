"""Summaries and answers after the feed equal those worked out anew on the refreshed tables."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from crashlens.plans import feed_jobs, summary_refresh
from crashlens.plans.breakdowns import crash_summary
from crashlens.plans.report import labelled_answers
from crashlens.plans.unit_versions import whole_feed
from crashlens.sources.feed import first_deliveries
from crashlens.sources.schemas import TABLE_SCHEMAS
from crashlens.sources.tables import CrashTables, crash_tables
from crashlens.storage import stored
from tests.conftest import as_bag, sf_dir

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def bag(df):
    return as_bag(tuple(r) for r in df.collect())


def small_tables(spark, **rows) -> CrashTables:
    tables = CrashTables(spark, "")
    for name, schema in TABLE_SCHEMAS.items():
        values = [tuple(r.get(n) for n in schema.fieldNames()) for r in rows.get(name, [])]
        tables._cache[name] = spark.createDataFrame(values, schema)
    return tables


def line(kind: str, **values) -> str:
    return ",".join(str(values.get(n, "")) for n in TABLE_SCHEMAS[kind].fieldNames())


def deliveries(spark, files):
    """Feed lines of (kind, day, lines); a kind and day given again is a second delivery."""
    rows = [(f"{kind}_{name}.csv", n, text, START + timedelta(days=day)) for kind, name, day, body in files for n, text in enumerate(["header", *body], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, arrived_at timestamp")


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up crashes: a has a repeated unit and a repeated dead person, n is only known to the feed."""
    unit = lambda crash, n: {"CRASH_ID": crash, "UNIT_NBR": n}
    person = lambda crash, n, dead: {"CRASH_ID": crash, "UNIT_NBR": 1, "PRSN_NBR": n, "DEATH_CNT": dead}
    tables = small_tables(
        spark, units=[unit("a", 1), unit("a", 1), unit("b", 1), unit(None, 1), unit("b", None)],
        persons=[person("a", 1, 1), person("a", 1, 1), person("a", 2, None), person("q", 1, 1)],
        charges=[{"CRASH_ID": "a"}], damages=[{"CRASH_ID": "z"}],
    )
    dead = lambda crash, n, count: line("persons", CRASH_ID=crash, UNIT_NBR=1, PRSN_NBR=n, DEATH_CNT=count)
    first = ("units", "1", 1, [line("units", CRASH_ID="a", UNIT_NBR=1), line("units", CRASH_ID="n", UNIT_NBR=4), "x"])
    feed = deliveries(spark, [
        first, ("persons", "1", 2, [dead("a", 1, 0), dead("n", 1, 1)]), ("charges", "1", 3, [line("charges", CRASH_ID="a"), line("charges", CRASH_ID="m")]),
        ("units", "2", 11, [line("units", CRASH_ID="a", UNIT_NBR=1), line("units", CRASH_ID="a", UNIT_NBR=2)]),
        ("persons", "2", 12, [dead("a", 1, 3), dead("n", 1, "")]), (*first[:2], 13, first[3]), ("damages", "1", 14, ["a,FENCE", ",FENCE"]),
    ])
    return tables, feed


EXPECTED = as_bag([("a", 2, 2, 2, 3, 2, 1), ("b", 2, 1, 0, 0, 0, 0), ("n", 1, 1, 1, 0, 0, 0), ("m", 0, 0, 0, 0, 1, 0), ("q", 0, 0, 1, 1, 0, 0), ("z", 0, 0, 0, 0, 0, 1)])


@pytest.mark.parametrize("days", [[30], [2, 13, 30]])
def test_steps_may_be_cut_anywhere(spark, made_up, days):
    tables, feed = made_up
    path = tempfile.mkdtemp(prefix="crashlens-summaries-")
    summary_refresh.store_summaries(tables, path)
    lines, since = first_deliveries(feed).withColumn("day", F.datediff("arrived_at", F.lit(START))), 0
    for step, day in enumerate(days, 1):
        new = lines.where(f"day >= {since} and day < {day}").drop("day")
        summary_refresh.refresh_summaries(spark, path, new, step)
        since = day
    # The last step runs again and finds its work done.
    summary_refresh.refresh_summaries(spark, path, new, step)
    assert bag(summary_refresh.stored_summaries(spark, path)) == EXPECTED


def test_refreshed_tables_give_the_same_summaries(made_up):
    tables, feed = made_up
    t = summary_refresh.refreshed_tables(tables, feed)
    assert bag(crash_summary(t["units"], t["persons"], t["charges"], t["damages"])) == EXPECTED


def test_first_arrivals_are_looked_for_once(made_up):
    tables, feed = made_up
    lines = stored(first_deliveries(feed), "test-lines")
    refreshed = summary_refresh.refreshed_tables(tables, lines, delivered_once=True)
    for kind, table in summary_refresh.refreshed_tables(tables, feed).items():
        assert bag(refreshed[kind]) == bag(table)
    plan = refreshed["charges"]._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "StringStartsWith(file_name,charges)" in plan


def test_only_named_crashes_change(spark, made_up):
    tables, feed = made_up
    path = tempfile.mkdtemp(prefix="crashlens-summaries-")
    summary_refresh.store_summaries(tables, path)
    summary_refresh.refresh_summaries(spark, path, first_deliveries(feed), 1)
    written = spark.read.parquet(f"{path}/summaries/batch_id=1")
    assert {r.CRASH_ID for r in written.collect()} == {"a", "n", "m"}


def test_whole_extract(spark):
    d = sf_dir("odd")
    t = summary_refresh.refreshed_tables(crash_tables(spark, d), whole_feed(spark, d))
    assert bag(summary_refresh.crash_summary_refresh_job(spark, d)) == bag(crash_summary(t["units"], t["persons"], t["charges"], t["damages"]))


def test_answers_after_feed(spark, made_up):
    d = sf_dir("sf0.001")
    tables, feed = crash_tables(spark, d), whole_feed(spark, d)
    refreshed = CrashTables(spark, "", _cache=summary_refresh.refreshed_tables(tables, feed))
    out = tempfile.mkdtemp(prefix="crashlens-refreshed-")
    twice = feed.union(feed.withColumn("arrived_at", F.col("arrived_at") + F.expr("interval 400 days")))
    assert bag(summary_refresh.answers_after_feed(tables, twice, f"{out}/a")) == bag(labelled_answers(refreshed))
    assert spark.read.parquet(f"{out}/a/quarantine").count() == feed_jobs.feed_line_validation(first_deliveries(feed)).where("status <> 'ok'").count()
    assert bag(summary_refresh.answers_after_feed(tables, feed.limit(0), f"{out}/b")) == bag(labelled_answers(tables))
