"""Ranges of death ratios against resamples drawn crash by crash."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from crashlens.plans.death_ranges import make_death_ratio_range
from crashlens.plans.refined import make_death_ratio
from crashlens.sources.tables import crash_tables
from tests.conftest import sf_dir

SCHEMA = "CRASH_ID string, VEH_BODY_STYL_ID string, VEH_MOD_YEAR int, VEH_MAKE_ID string, DEATH_CNT int"


def sample_units() -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for crash in range(900):
        dead = rng.random() < 0.2
        for _ in range(rng.choice([1, 1, 2, 3])):
            make = rng.choice(["A", "A", "A", "B", "C", None])
            deaths = rng.choice([1, 1, 2]) if dead and rng.random() < (0.9 if make == "A" else 0.5) else 0
            rows.append((f"c{crash}", rng.choice(["CAR", "VAN", None]), rng.choice([2001, 2002, None]), make, deaths))
    rows += [(None, "CAR", 2001, "B", i % 10 == 0) for i in range(300)]
    rows += [("pile-up", "CAR", 2001, "A", i % 40 == 0) for i in range(80)]
    rows += [("c1", "CAR", 2001, "A", None), ("c2", "CAR", 2001, "A", -3), ("c3", "TRAM", 1999, "NEVER", 0)]
    return [(*row[:4], row[4] if row[4] is None else int(row[4])) for row in rows] + [("c9", "VAN", 2002, "C", 0)] * 4


def plain_ranges(rows: list[tuple], resamples: int) -> dict[str | None, tuple[float, float]]:
    """2.5% and 97.5% quantiles of each make's ratio, drawing whole crashes with replacement."""
    rows = [r for r in rows if r[4] is not None and r[4] >= 0]
    crashes: dict = defaultdict(list)
    for i, row in enumerate(rows):
        crashes[row[0] or i].append(i)
    number = {i: c for c, members in enumerate(crashes.values()) for i in members}
    crash = np.array([number[i] for i in range(len(rows))])
    deaths = np.array([r[4] for r in rows], float)
    code = lambda values: np.unique([repr(v) for v in values], return_inverse=True)[1]
    stratum, makes = code([r[1:3] for r in rows]), {m: np.array([r[3] == m for r in rows]) for m in {r[3] for r in rows}}
    rng, found = np.random.default_rng(1), defaultdict(list)
    for _ in range(resamples):
        times = rng.multinomial(len(crashes), np.full(len(crashes), 1 / len(crashes)))[crash]
        units = np.bincount(stratum, times)
        rate = np.bincount(stratum, times * deaths) / np.maximum(units, 1)
        for make, own in makes.items():
            expected = (times * rate[stratum])[own].sum()
            if expected > 0:
                found[make].append((times * deaths)[own].sum() / expected)
    return {make: tuple(np.quantile(ratios, [0.025, 0.975])) for make, ratios in found.items()}


def test_ranges_match_plain_resampling(spark):
    rows = sample_units()
    units = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.VEH_MAKE_ID: r for r in make_death_ratio_range(units).collect()}
    exact = {r.VEH_MAKE_ID: r for r in make_death_ratio(units).collect()}
    assert found.keys() == exact.keys()
    for make, r in found.items():
        assert r.deaths == exact[make].deaths and r.ratio == pytest.approx(exact[make].ratio)
    assert found["NEVER"][2:] == (None, None, None)
    plain = plain_ranges(rows, 4000)
    for make, (low, high) in plain.items():
        assert abs(found[make].low - low) < 0.1 * (high - low) and abs(found[make].high - high) < 0.1 * (high - low)
    for r in make_death_ratio_range(units.repartition(3)).collect():
        assert r[3:] == pytest.approx(found[r.VEH_MAKE_ID][3:])


def test_ranges_of_an_extract(spark):
    units = crash_tables(spark, sf_dir("sf0.001")).units
    rows = make_death_ratio_range(units, 200).collect()
    assert len(rows) == make_death_ratio(units).count()
    assert all(r.low is None or 0 <= r.low <= r.high for r in rows)
    assert make_death_ratio_range(units.limit(0)).count() == 0
