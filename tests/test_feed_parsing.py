"""Feed lines: splitting, validation, typed binding, CSV reading and latest-wins merges.

The lines below are made up for the tests; several are deliberately malformed.
"""

from __future__ import annotations

import datetime
import os
import random
import re
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType

from crashlens.operators.merge import latest_per_key, upsert
from crashlens.plans import feed_jobs
from crashlens.sources import feed as fl
from crashlens.sources.schemas import TABLE_SCHEMAS, UNITS
from crashlens.sources.tables import read_csv_table

T0 = datetime.datetime(2024, 1, 1, 8, 0, 0)


def feed_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, arrived_at timestamp")


def test_split_fields(spark):
    lines = ['a,,b', 'a,"p, q",c', '', 'x', 'd,3', ',', '"",x']
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    got = [r[0] for r in df.select(fl.split_fields("line")).collect()]
    assert got == [["a", "", "b"], ["a", "p, q", "c"], [""], ["x"], ["d", "3"], ["", ""], ["", "x"]]


def test_validation_statuses_and_binding(spark):
    header = "CRASH_ID,UNIT_NBR,PRSN_NBR,CHARGE,CITATION_NBR"
    rows = [
        ("charges_20240101_0000001.csv", 1, header, T0),
        ("charges_20240101_0000001.csv", 2, "12,1,1,SPEEDING,C1", T0),
        ("charges_20240101_0000001.csv", 3, "", T0),
        ("charges_20240101_0000001.csv", 4, "12,2.0,1,SPEEDING,C1", T0),
        ("charges_20240101_0000001.csv", 5, "12,N/A,1,SPEEDING,C1", T0),
        ("charges_20240101_0000001.csv", 6, "12,1,1,SPEEDING", T0),
        ("charges_20240101_0000001.csv", 7, ",1,1,SPEEDING,C1", T0),
        ("charges_20240101_0000001.csv", 8, '12,1,1,"SPEEDING, OVER LIMIT",C1', T0),
        ("charges_20240101_0000001.csv", 9, "12,99999999999,1,X,C1", T0),
        ("charges_20240101_0000001.csv", 10, "12,+3,-1,X,NA", T0),
        ("persons_20240101_0000002.csv", 2, ",".join(["9", "1", "1"] + [""] * 13 + ["abc"] + [""] * 15), T0),
        ("persons_20240101_0000002.csv", 3, ",".join(["9", "1", "1"] + [""] * 13 + ["0.08"] + [""] * 15), T0),
        ("other_20240101_0000003.csv", 2, "whatever", T0),
    ]
    feed = feed_df(spark, rows)
    status = {(r.file_name[:7], r.line_no): r.status for r in feed_jobs.feed_line_validation(feed).collect()}
    assert status == {
        ("other_2", 2): "unknown_kind",
        ("charges", 2): "ok", ("charges", 3): "empty", ("charges", 4): "bad_integer", ("charges", 5): "bad_integer",
        ("charges", 6): "field_count", ("charges", 7): "missing_key", ("charges", 8): "ok",
        ("charges", 9): "bad_integer", ("charges", 10): "ok", ("persons", 2): "bad_float", ("persons", 3): "ok",
    }
    typed = {r.line_no: tuple(r)[3:] for r in feed_jobs.csv_typed_scan(feed).collect()}
    assert 3 not in typed
    assert typed[2] == ("12", 1, 1, "SPEEDING", "C1")
    assert typed[4] == ("12", None, 1, "SPEEDING", "C1")
    assert typed[6] == ("12", 1, 1, "SPEEDING", None)
    assert typed[7] == (None, 1, 1, "SPEEDING", "C1")
    assert typed[8] == ("12", 1, 1, "SPEEDING, OVER LIMIT", "C1")
    assert typed[10] == ("12", 3, -1, "X", "NA")


def test_csv_reader_binds_by_position(spark):
    # Header deliberately wrong: fields bind by position, not by name.
    text = "\n".join([
        "x,y,z,w,v",
        "007,1,2,NA,C",
        "b,NA,,,",
        'c,2,3,"p, q",',
        "d,3",
        "e,4,5,v,w,extra",
        "g,6.0,7,w,x",
        "",
    ])
    folder = tempfile.mkdtemp(prefix="crashlens-csv-")
    with open(os.path.join(folder, "charges.csv"), "w") as f:
        f.write(text + "\n")
    got = [tuple(r) for r in read_csv_table(spark, folder, "charges").collect()]
    assert got == [
        ("007", 1, 2, "NA", "C"),
        ("b", None, None, None, None),
        ("c", 2, 3, "p, q", None),
        ("d", 3, None, None, None),
        ("e", 4, 5, "v", "w"),
        ("g", None, 7, "w", "x"),
    ]


def test_latest_wins_against_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        key = rng.choice(["a", "b", "c", None])
        rows.append((key, rng.randint(0, 5), f"f{rng.randint(0, 3)}", rng.randint(1, 9), f"v{i}"))
    df = spark.createDataFrame(rows, "k string, t int, file string, line int, value string")
    got = {r.k: r.value for r in latest_per_key(df, ["k"], ["t", "file", "line"], ["value"]).collect()}
    expected = {}
    for k, t, file, line, value in rows:
        if k is None:
            continue
        if k not in expected or (t, file, line, value) > expected[k][0]:
            expected[k] = ((t, file, line, value), value)
    assert got == {k: v[1] for k, v in expected.items()}


def test_upsert_keeps_unmatched_and_null_keys(spark):
    base = spark.createDataFrame([("a", 1, "old"), ("a", 1, "old"), ("b", 1, "keep"), (None, 1, "nullkey")],
                                 "CRASH_ID string, UNIT_NBR int, v string")
    winners = spark.createDataFrame([("a", 1, "new"), ("c", 2, "added")], "CRASH_ID string, UNIT_NBR int, v string")
    got = sorted((tuple(r) for r in upsert(base, winners, ["CRASH_ID", "UNIT_NBR"]).collect()), key=str)
    assert got == sorted([("a", 1, "new"), ("b", 1, "keep"), (None, 1, "nullkey"), ("c", 2, "added")], key=str)


def test_redelivery_changes_nothing(spark):
    header = "CRASH_ID,UNIT_NBR,DRVR_LIC_ENDORS_ID"
    units_header = ",".join(f.name for f in UNITS.fields)
    unit_line = ",".join(["5", "1"] + ["X"] * 5 + ["2001"] + ["RED"] + ["Y"] * 21 + ["0"] * 7)
    rows = [
        ("units_20240101_0000001.csv", 1, units_header, T0),
        ("units_20240101_0000001.csv", 2, unit_line, T0),
        ("endorsements_20240101_0000002.csv", 1, header, T0),
    ]
    base = spark.createDataFrame([], "CRASH_ID string").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in UNITS.fields]
    )
    once = feed_jobs.units_feed_upsert(base, feed_df(spark, rows)).collect()
    again = rows + [(f, n, line, T0 + datetime.timedelta(days=3)) for f, n, line, _ in rows]
    twice = feed_jobs.units_feed_upsert(base, feed_df(spark, again)).collect()
    assert [tuple(r) for r in once] == [tuple(r) for r in twice]
    assert len(once) == 1 and once[0].VEH_MOD_YEAR == 2001


def test_lateness(spark):
    rows = [
        ("units_20240101_0000001.csv", 1, "h", datetime.datetime(2024, 1, 1, 5)),
        ("units_20240101_0000001.csv", 2, "l", datetime.datetime(2024, 1, 1, 5)),
        ("units_20240101_0000001.csv", 2, "l", datetime.datetime(2024, 1, 9, 5)),
        ("units_20240101_0000002.csv", 2, "l", datetime.datetime(2024, 1, 3, 0)),
        ("units_20240101_0000002.csv", 3, "l", datetime.datetime(2024, 1, 2, 23, 59, 59)),
    ]
    got = [tuple(r) for r in feed_jobs.feed_lateness_by_day(feed_df(spark, rows)).collect()]
    assert got == [("units", datetime.date(2024, 1, 1), 2, 3, 1)]


def test_late_redelivery_changes_nothing(spark):
    header = ",".join(f.name for f in UNITS.fields)

    def unit_line(color):
        return ",".join(["5", "1"] + ["X"] * 5 + ["2001", color] + ["Y"] * 21 + ["0"] * 7)

    rows = [
        ("units_20240101_0000001.csv", 1, header, T0),
        ("units_20240101_0000001.csv", 2, unit_line("RED"), T0),
        ("units_20240102_0000002.csv", 1, header, T0 + datetime.timedelta(days=1)),
        ("units_20240102_0000002.csv", 2, unit_line("BLU"), T0 + datetime.timedelta(days=1)),
        # The first file delivered again after the correction.
        ("units_20240101_0000001.csv", 1, header, T0 + datetime.timedelta(days=5)),
        ("units_20240101_0000001.csv", 2, unit_line("RED"), T0 + datetime.timedelta(days=5)),
    ]
    base = spark.createDataFrame([], "CRASH_ID string").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in UNITS.fields]
    )
    feed = feed_df(spark, rows)
    assert [r.VEH_COLOR_ID for r in feed_jobs.feed_upsert(base, feed, "units").collect()] == ["BLU"]


def _python_split(line):
    """The splitting rule written out by hand: a field after a comma is either a
    quoted run up to the next quote (quotes dropped) or everything up to the next comma."""
    s = "," + line
    fields, pos = [], 0
    while pos < len(s):
        if s[pos] != ",":
            pos += 1
            continue
        start = pos + 1
        if start < len(s) and s[start] == '"':
            close = s.find('"', start + 1)
            if close != -1:
                fields.append(s[start + 1 : close])
                pos = close + 1
                continue
        end = s.find(",", start)
        end = len(s) if end == -1 else end
        fields.append(s[start:end])
        pos = end
    return fields


def test_split_fields_matches_rule_on_random_lines(spark):
    rng = random.Random(17)
    # Random made-up lines over a tiny alphabet, so commas and quotes collide often.
    lines = ["".join(rng.choice('ab, "') for _ in range(rng.randint(0, 24))) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", fl.split_fields("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == _python_split(line), repr(line)


def _python_status(kind_ints, kind_floats, n_fields, line):
    if line == "":
        return "empty"
    fields = _python_split(line)
    if len(fields) != n_fields:
        return "field_count"
    for i in kind_ints:
        v = fields[i]
        if v != "" and not (re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31):
            return "bad_integer"
    for i in kind_floats:
        v = fields[i]
        if v != "" and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
            return "bad_float"
    if fields[0] == "":
        return "missing_key"
    return "ok"


def test_line_status_matches_rule_on_random_lines(spark):
    rng = random.Random(23)
    # Made-up field values, several of them malformed on purpose.
    values = ["", "12", "+3", "-0", "007", "2.0", "N/A", "99999999999", "2147483647", "-2147483648", "x y", '"a, b"', ".5", "1."]
    rows = []
    for i in range(1500):
        kind = rng.choice(["charges", "persons", "damages"])
        n = len(TABLE_SCHEMAS[kind].fields) + rng.choice([0, 0, 0, -1, 1])
        line = "" if rng.random() < 0.03 else ",".join(rng.choice(values) for _ in range(max(n, 1)))
        rows.append((f"{kind}_20240101_{i:07d}.csv", 2, line, T0))
    statuses = {r.file_name: r.status for r in feed_jobs.feed_line_validation(feed_df(spark, rows)).collect()}
    for file_name, _, line, _ in rows:
        kind = file_name.split("_")[0]
        schema = TABLE_SCHEMAS[kind]
        ints = [i for i, f in enumerate(schema.fields) if isinstance(f.dataType, IntegerType)]
        floats = [i for i, f in enumerate(schema.fields) if isinstance(f.dataType, FloatType)]
        assert statuses[file_name] == _python_status(ints, floats, len(schema.fields), line), (kind, line)
