"""The as-of join against a search through all versions, and units as persons' records found them."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from crashlens.operators.as_of import as_of_join
from crashlens.plans import unit_versions
from crashlens.sources import feed as feedlib
from crashlens.sources.schemas import PERSONS, UNIT_KEY, UNITS
from crashlens.sources.tables import crash_tables
from tests.conftest import as_bag, sf_dir

START = datetime(2023, 12, 30, tzinfo=timezone.utc)


def test_matches_search_through_all_versions(spark):
    rng = random.Random(6)
    hours = lambda: START + timedelta(hours=rng.randrange(200))
    keys = [("hot", 1)] * 8 + [("a", 1), ("a", 2), ("b", None), (None, 1)]
    versions = {(*rng.choice(keys), hours()): f"v{i}" for i in range(150)}
    records = [(i, *rng.choice([*keys, ("none", 1)]), rng.choice([hours(), None])) for i in range(300)]
    records += records[:5]
    expected = []
    for i, a, b, at in records:
        begun = [(t, name) for (x, y, t), name in versions.items() if None not in (a, b, at) and (x, y) == (a, b) and t <= at]
        expected.append((i, max(begun)[1] if begun else None))
    left = spark.createDataFrame(records, "i int, a string, b int, at timestamp")
    right = spark.createDataFrame([(*k, v) for k, v in versions.items()], "a string, b int, since timestamp, name string")
    right = right.union(spark.createDataFrame([("a", 1, None, "timeless")], right.schema))
    found = as_of_join(left, right, ["a", "b"], "at", "since")
    assert as_bag((r.i, r.version and r.version.name) for r in found.collect()) == as_bag(expected)


def test_small_feed(spark):
    def text(schema, **values):
        return ",".join(values.get(name, "") for name in schema.fieldNames())

    def unit(colour):
        return text(UNITS, CRASH_ID="a", UNIT_NBR="1", VEH_COLOR_ID=colour)

    def person(crash, number):
        return text(PERSONS, CRASH_ID=crash, UNIT_NBR="1", PRSN_NBR=number)

    day = lambda n: START + timedelta(days=n)
    # Made-up files: the second delivery of the first units file comes after a correction and changes nothing.
    files = [
        ("persons_1.csv", day(0), [person("a", "1"), person("z", "1")]), ("units_1.csv", day(1), [unit("RED")]),
        ("persons_2.csv", day(1), [person("a", "2"), "a,x"]), ("units_2.csv", day(2), [unit("BLUE")]), ("units_1.csv", day(3), [unit("RED")]),
        ("persons_3.csv", day(4), [person("a", "2")]), ("persons_1.csv", day(5), [person("a", "1"), person("z", "1")]),
    ]
    lines = [(name, i, line, at) for name, at, body in files for i, line in enumerate(["header", *body], 1)]
    feed = spark.createDataFrame(lines, "file_name string, line_no int, line string, arrived_at timestamp")
    given = [{"CRASH_ID": "a", "UNIT_NBR": 1, "VEH_COLOR_ID": c} for c in ("TAN", "TAN", "GREY")]
    units = spark.createDataFrame([tuple(r.get(n) for n in UNITS.fieldNames()) for r in given], UNITS)
    found = unit_versions.unit_as_of_person_arrival(units, feed)
    got = as_bag(tuple(r) for r in found.select("file_name", "CRASH_ID", "PRSN_NBR", "VEH_COLOR_ID", F.datediff("valid_from", F.lit(START))).collect())
    assert got == as_bag([
        ("persons_1.csv", "a", 1, "TAN", None), ("persons_1.csv", "a", 1, "TAN", None), ("persons_1.csv", "a", 1, "GREY", None),
        ("persons_1.csv", "z", 1, None, None), ("persons_2.csv", "a", 2, "RED", 1), ("persons_3.csv", "a", 2, "BLUE", 2),
    ])


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_equals_range_join_with_history(spark, extract):
    d = sf_dir(extract)
    units, feed = crash_tables(spark, d).units, unit_versions.whole_feed(spark, d)
    history = unit_versions.units_history(units, feed)
    persons = feedlib.applicable_records(feedlib.first_deliveries(feed.where("file_name like 'persons%'")), "persons").alias("p")
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("p.arrived_at"))) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("p.arrived_at")))
    same = (F.col("p.CRASH_ID") == F.col("h.CRASH_ID")) & (F.col("p.UNIT_NBR") == F.col("h.UNIT_NBR"))
    plain = persons.join(history.alias("h"), same & held, "left").select(
        "file_name", "line_no", "arrived_at", *[f"p.{k}" for k in UNIT_KEY], "PRSN_NBR", *[f"h.{c}" for c in unit_versions.SEEN_COLUMNS], "valid_from"
    )
    found = unit_versions.unit_as_of_person_arrival_job(spark, d)
    assert found.columns == plain.columns
    rows = as_bag(tuple(r) for r in found.collect())
    assert rows == as_bag(tuple(r) for r in plain.collect()) and rows.total() > 0
