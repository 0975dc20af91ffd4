"""Repeated rows are told from rows that only look alike."""

from __future__ import annotations

from crashlens.plans.quality import duplicate_counts, unit_key_conflicts


def test_nulls_and_moved_values_make_different_rows(spark):
    rows = [
        ("a", None, 1), ("a", None, 1), (None, "a", 1), ("a", "", 1), ("", "a", 1), ("a", "a", None), ("a", "a", 0),
        (None, None, None), (None, None, None), (None, None, None), ("", None, None), (None, "", None), ("ab", "", 1), ("a", "b", 1),
    ]
    table = spark.createDataFrame(rows, "x string, y string, n int")
    assert [tuple(r) for r in duplicate_counts(table, "t").collect()] == [("t", 14, 11, 3)]
    assert [tuple(r) for r in duplicate_counts(table.limit(0), "t").collect()] == [("t", 0, 0, 0)]


def test_unit_versions_are_told_apart_by_hashes(spark):
    rows = [("1", 1, "a", None), ("1", 1, None, "a"), ("1", 1, "a", None), ("2", 1, "b", "b"), ("2", 1, "b", "b")]
    found = unit_key_conflicts(spark.createDataFrame(rows, "CRASH_ID string, UNIT_NBR int, VIN string, OWNR_ZIP string"))
    assert [tuple(r) for r in found.collect()] == [("1", 1, 3, 2)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert not [line for line in plan.splitlines() if "HashAggregate" in line and "VIN" in line.split("functions=")[0]]
