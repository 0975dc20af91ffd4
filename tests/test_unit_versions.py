"""Yearly versions and history of the units table, and lookups in stored summaries."""

from __future__ import annotations

import re
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from crashlens.operators.joins import mark_matches
from crashlens.plans import breakdowns, feed_jobs, unit_versions
from crashlens.plans.questions import male_deaths_per_crash
from crashlens.sources.schemas import UNITS
from crashlens.sources.tables import crash_tables, look_up, read_feed_lines, write_ranged_table
from tests.conftest import as_bag, sf_dir


def _bag(df):
    return as_bag(tuple(r) for r in df.collect())


def _at(year: int, day: int = 1) -> datetime:
    return datetime(year, 1, day, 12, tzinfo=timezone.utc)


def _unit(crash: str | None, number: int | None, colour: str) -> dict:
    return {"CRASH_ID": crash, "UNIT_NBR": number, "VEH_COLOR_ID": colour}


def _line(crash: str, number: str, colour: str) -> str:
    values = {"CRASH_ID": crash, "UNIT_NBR": number, "VEH_COLOR_ID": colour}
    return ",".join(values.get(name, "") for name in UNITS.fieldNames())


@pytest.fixture(scope="module")
def small(spark):
    """Made-up units and feed files: two corrections, a late copy of the first, a new unit and a bad line."""
    rows = [_unit("a", 1, "RED"), _unit("a", 1, "RED"), _unit("b", 1, "BLUE"), _unit(None, 1, "TAN"), _unit("c", None, "TAN")]
    units = spark.createDataFrame([tuple(r.get(n) for n in UNITS.fieldNames()) for r in rows], UNITS)
    files = [
        ("units_20200101.csv", _at(2020), [_line("a", "1", "GREEN"), _line("n", "2", "GREY"), _line("a", "x", "BAD")]),
        ("units_20210101.csv", _at(2021), [_line("a", "1", "WHITE")]),
        ("units_20200101.csv", _at(2022), [_line("a", "1", "GREEN"), _line("n", "2", "GREY"), _line("a", "x", "BAD")]),
        ("persons_20200101.csv", _at(2020), ["a,1"]),
    ]
    lines = [(name, i, text, at) for name, at, body in files for i, text in enumerate(["header", *body], 1)]
    return units, spark.createDataFrame(lines, "file_name string, line_no int, line string, arrived_at timestamp")


def test_history_of_small_feed(small):
    found = unit_versions.units_history(*small).select(
        "CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID", F.year("valid_from"), F.year("valid_to")
    )
    assert _bag(found) == as_bag([
        ("a", 1, "RED", None, 2020), ("a", 1, "RED", None, 2020), ("a", 1, "GREEN", 2020, 2021), ("a", 1, "WHITE", 2021, None),
        ("b", 1, "BLUE", None, None), ("n", 2, "GREY", 2020, None), (None, 1, "TAN", None, None), ("c", None, "TAN", None, None),
    ])


def test_versions_by_year_of_small_feed(spark, small):
    work = tempfile.mkdtemp(prefix="crashlens-years-")
    last = unit_versions.apply_feed_by_year(spark, *small, f"{work}/units", f"{work}/bad")
    assert _bag(last.select("CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID")) == as_bag(
        [("a", 1, "WHITE"), ("b", 1, "BLUE"), ("n", 2, "GREY"), (None, 1, "TAN"), ("c", None, "TAN")]
    )
    assert [r.status for r in spark.read.parquet(f"{work}/bad").collect()] == ["bad_integer"]


def test_years_are_merged_into_named_rows_only(spark, small, monkeypatch):
    work, merged_into = tempfile.mkdtemp(prefix="crashlens-years-"), []

    def apply_feed(spark, kind, table_dir, *args, **options):
        merged_into.append(feed_jobs.read_current_version(spark, table_dir, UNITS).count())
        return feed_jobs.apply_feed(spark, kind, table_dir, *args, **options)

    monkeypatch.setattr(unit_versions, "apply_feed", apply_feed)
    unit_versions.apply_feed_by_year(spark, *small, f"{work}/units", f"{work}/bad")
    assert merged_into == [2, 2]  # Both rows of a, then a and n; b and the rows without a whole key stay out.
    colours = [_bag(spark.read.parquet(f"{work}/units/v={v}").select("CRASH_ID", "VEH_COLOR_ID")) for v in range(3)]
    others = [("b", "BLUE"), (None, "TAN"), ("c", "TAN")]
    assert colours == [as_bag([*named, *others]) for named in (
        [("a", "RED"), ("a", "RED")], [("a", "GREEN"), ("n", "GREY")], [("a", "WHITE"), ("n", "GREY")],
    )]


def test_matches_are_marked_without_a_sort(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("a", None), (None, 1)], "k string, n int")
    right = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), (None, 1)], "k string, n int")
    marked = mark_matches(left, right, ["k", "n"], "found")
    assert _bag(marked) == as_bag([("a", 1, True), ("a", 1, True), ("b", 1, False), ("a", None, False), (None, 1, False)])
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort [" not in plan


@pytest.mark.parametrize("extract", ["sf0.001"])
def test_history_and_versions_equal_one_merge(spark, extract):
    d = sf_dir(extract)
    feed = read_feed_lines(spark, d).union(read_feed_lines(spark, d, "correction_lines"))
    merged = _bag(feed_jobs.units_feed_upsert(crash_tables(spark, d).units, feed))
    assert _bag(unit_versions.units_current_version_job(spark, d)) == merged
    assert _bag(unit_versions.units_history_job(spark, d).where("valid_to IS NULL").drop("valid_from", "valid_to")) == merged


def test_lookup_equals_filter(spark):
    d = sf_dir("sf0.001")
    wanted = male_deaths_per_crash(crash_tables(spark, d).persons).where("male_deaths > 2")
    expected = breakdowns.crash_summary_job(spark, d).join(wanted.select("CRASH_ID"), "CRASH_ID", "left_semi")
    assert _bag(breakdowns.crash_summary_lookup_job(spark, d)) == _bag(expected)


def test_lookup_reads_only_parts_with_wanted_keys(spark):
    path = tempfile.mkdtemp(prefix="crashlens-ranges-") + "/table"
    table = spark.range(1000).select(F.format_string("%04d", "id").alias("k"), "id").union(spark.sql("SELECT NULL, -1L"))
    write_ranged_table(table, "k", path, 8)
    wanted = spark.createDataFrame([("0500",), ("0500",), ("9999",), (None,)], "k string")
    found = look_up(spark, path, "k", wanted)
    assert [tuple(r) for r in found.collect()] == [("0500", 500)]
    assert re.search(r"PartitionFilters: \[[^]]*part#\d+ (=|IN)", found._jdf.queryExecution().toString())
    assert look_up(spark, path, "k", wanted.where("k > '9'")).count() == 0
