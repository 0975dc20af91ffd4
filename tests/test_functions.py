"""Column expressions against plain-Python versions of the same rules."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from crashlens.functions.columns import (
    VIN_WEIGHTS,
    death_time_minutes,
    first_integer,
    normalised_charge,
    vin_status,
)


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_first_integer(spark):
    cases = {
        "L 5 OF 10": 5,
        "L -06.5": 6,
        "none": None,
        None: None,
        "L 99999999999": None,
        "L ٥": None,  # Arabic-Indic digit five: not an ASCII digit
        "DAMAGE LEVEL 05": 5,
        "DAMAGE LEVEL 7 (HIGHEST)": 7,
        "DAMAGE LEVEL ５": None,  # full-width digit five
        "2147483647": 2147483647,
        "2147483648": None,
        "NO DAMAGE": None,
    }
    assert _one_column(spark, list(cases), first_integer) == list(cases.values())


def _python_minutes(text):
    t = text.strip()
    m = re.fullmatch(r"([01]?[0-9]|2[0-3]):([0-5][0-9])", t)
    if m:
        return int(m.group(1)) * 60 + int(m.group(2))
    m = re.fullmatch(r"(0?[1-9]|1[0-2]):([0-5][0-9]) ([AaPp][Mm])", t)
    if m:
        return (int(m.group(1)) % 12 + (12 if m.group(3).upper() == "PM" else 0)) * 60 + int(m.group(2))
    return None


def test_death_time_minutes(spark):
    values = ["14:05", "2:05 PM", "12:00 AM", "12:30 pm", "UNKNOWN", " 7:45 ", "24:00", "13:05 PM", "0:00",
              "9:5", "09:59", "1:00PM", "11:59 Am", "00:00 AM", ""]
    got = _one_column(spark, values, death_time_minutes)
    assert got == [_python_minutes(v) for v in values]
    assert got[:4] == [845, 845, 0, 750]


VALUES = dict(zip("ABCDEFGHJKLMNPRSTUVWXYZ", [1, 2, 3, 4, 5, 6, 7, 8, 1, 2, 3, 4, 5, 7, 9, 2, 3, 4, 5, 6, 7, 8, 9]))


def _python_check(vin):
    total = sum((int(c) if c.isdigit() else VALUES[c]) * w for c, w in zip(vin, VIN_WEIGHTS))
    return "X" if total % 11 == 10 else str(total % 11)


def _python_vin_status(vin):
    if len(vin) != 17:
        return "length"
    if not re.fullmatch(r"[0-9A-HJ-NPR-Z]{17}", vin):
        return "character"
    if len(set(vin)) == 1:
        return "placeholder"
    return "valid" if vin[8] == _python_check(vin) else "check_digit"


def test_vin_status_matches_python(spark):
    # Made-up VINs: a known valid one, its variants, and random strings.
    rng = random.Random(3)
    alphabet = "0123456789ABCDEFGHJKLMNPRSTUVWXYZ"
    values = ["1M8GDM9AXKP042788", "1M8GDM9A1KP042788", "00000000000000000", "1m8gdm9axkp042788", "1M8GDM9AXKP04278",
              "1M8GDM9AXKP0427888", "IM8GDM9AXKP042788", "11111111111111111", ""]
    for _ in range(300):
        vin = "".join(rng.choice(alphabet) for _ in range(17))
        values.append(vin)
        values.append(vin[:8] + _python_check(vin) + vin[9:])
    got = _one_column(spark, values, vin_status)
    assert got == [_python_vin_status(v) for v in values]
    assert got[0] == "valid"
    assert got.count("valid") >= 300


def test_normalised_charge(spark):
    values = ["  speeding -  over limit ", "SPEEDING - OVER LIMIT", "straße", None, "a\tb"]
    assert _one_column(spark, values, normalised_charge) == [
        "SPEEDING - OVER LIMIT", "SPEEDING - OVER LIMIT", "STRASSE", None, "A B",
    ]
