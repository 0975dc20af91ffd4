"""Stored tables after restarts and after writes that broke off."""

from __future__ import annotations

import shutil

import pytest

from crashlens.functions.columns import int_text, is_bad_decimal_text
from crashlens.operators.joins import with_match, without_match
from crashlens.plans import feed_jobs
from crashlens.session import new_work_dir
from crashlens.sources.schemas import TABLE_SCHEMAS
from crashlens.streaming.jobs import bucketed_person_weights, speeding_state_counts
from pyspark.sql import functions as F


def _rows(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_weights_survive_a_restart_with_fewer_cores_and_a_broken_write(spark):
    persons = _rows(spark, "persons", [dict(CRASH_ID=str(i), UNIT_NBR=1, PRSN_NBR=1, DRVR_LIC_STATE_ID="TX") for i in range(60)])
    charges = _rows(spark, "charges", [dict(CRASH_ID=str(i), UNIT_NBR=1, PRSN_NBR=1, CHARGE="SPEEDING") for i in range(60)])
    folder = new_work_dir(spark, "weights")
    # Made up for the test: a folder that a dying write left without its marker.
    person_part = f"{folder}/buckets=3-broken"
    persons.limit(1).write.parquet(person_part)
    local = person_part.removeprefix("file:")
    shutil.move(f"{local}/_SUCCESS", f"{local}/_started")
    for buckets in (8, 4, 2):
        weights = bucketed_person_weights(persons, folder, buckets)
        assert [tuple(r) for r in speeding_state_counts(charges, weights).collect()] == [("TX", 60)]
        spark.sql(f"DROP TABLE {weights.sparkSession.catalog.listTables()[0].name}")


def test_broken_write_leaves_the_current_version(spark):
    units = _rows(spark, "units", [dict(CRASH_ID="1", UNIT_NBR=1, VEH_COLOR_ID="RED")])
    folder = new_work_dir(spark, "units")
    feed_jobs.rewrite_table(spark, units, folder)
    broken = f"{folder}/v=1"
    units.limit(0).write.parquet(broken)
    local = broken.removeprefix("file:")
    shutil.move(f"{local}/_SUCCESS", f"{local}/_started")
    read = lambda: feed_jobs.read_current_version(spark, folder, units.schema).count()
    assert read() == 1
    feed_jobs.rewrite_table(spark, units.union(units), folder)
    assert read() == 2


@pytest.mark.parametrize("text, value", [("5", 5), ("+5", 5), ("5\r", None), ("5\n", None), (" 5", None)])
def test_numbers_end_where_the_text_ends(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(int_text("t"), is_bad_decimal_text(F.col("t"))).first()
    assert tuple(row) == (value, value is None)


def test_matches_with_null_keys_and_a_hot_key(spark):
    rows = [("a", 1)] * 50 + [("b", 2), (None, 3), ("c", None)]
    left, right = spark.createDataFrame(rows, "k string, n int"), spark.createDataFrame([("a", 1), ("a", 1), (None, 3)], "k string, n int")
    assert with_match(left, right, ["k", "n"]).count() == 50
    assert sorted(map(str, without_match(left, right, ["k", "n"]).collect())) == sorted(
        ["Row(k='b', n=2)", "Row(k=None, n=3)", "Row(k='c', n=None)"]
    )
