"""Factor combinations against counts of every subset, and levels against every possible division."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations
from math import log

from crashlens.plans.patterns import FACTORS, death_level_changes, fatal_factor_combinations, levels
from crashlens.plans.feed_jobs import weekly_deaths_trend
from crashlens.sources.tables import read_feed_lines
from tests.conftest import sf_dir


def test_combinations_match_counts_of_all_subsets(spark):
    rng = random.Random(2)
    names = ["NA", None, "SPEED", "ALCOHOL", "PHONE", "speed", "RARE", "FATIGUE"]
    pick = lambda: rng.choices(names, [6, 2, 5, 3, 3, 2, 0.05, 1])[0]
    units = [(f"c{rng.randrange(300)}", pick(), pick(), pick()) for _ in range(900)] + [(None, "SPEED", "PHONE", "NA")]
    units += units[:50]
    persons = [(f"c{rng.randrange(300)}", rng.choice([0, 1, None, -1])) for _ in range(200)] + [(None, 1), ("elsewhere", 1)]
    factors = defaultdict(set)
    for crash, *found in units:
        if crash:
            factors[crash] |= set(found) - {"NA", None}
    dead = {c for c, n in persons if (n or 0) > 0} & set(factors)
    counts = defaultdict(lambda: [0, 0])
    for crash, found in factors.items():
        for size in range(2, len(found) + 1):
            for chosen in combinations(sorted(found), size):
                counts[chosen][0] += 1
                counts[chosen][1] += crash in dead
    share = len(dead) / len(factors)
    expected = {
        (chosen, n, d, round(d / n / share, 9)) for chosen, (n, d) in counts.items() if 100 * n >= 5 * len(factors) and d * len(factors) > n * len(dead)
    }
    table = spark.createDataFrame(units, ", ".join(f"{c} string" for c in ["CRASH_ID", *FACTORS]))
    deaths = spark.createDataFrame(persons, "CRASH_ID string, DEATH_CNT int")
    found = fatal_factor_combinations(table, deaths, 0.05).collect()
    assert {(tuple(r[0]), r[1], r[2], round(r[3], 9)) for r in found} == expected and len(found) == len(expected) > 5
    assert fatal_factor_combinations(table, deaths.limit(0)).count() == 0
    assert fatal_factor_combinations(table.limit(0), deaths).count() == 0


def plain_levels(values: list[int]) -> list[tuple[int, int]]:
    n = len(values)
    mean = sum(values) / n
    price = 2 * sum((x - mean) ** 2 for x in values) / n * log(n)
    options = []
    for size in range(n):
        for cuts in combinations(range(1, n), size):
            edges = [0, *cuts, n]
            runs = [values[a:b] for a, b in zip(edges, edges[1:])]
            cost = sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs) + price * len(runs)
            options.append((round(cost, 9), len(runs), edges))
    edges = min(options)[2]
    return [(a, b - 1) for a, b in zip(edges, edges[1:])]


def test_levels_match_all_divisions():
    rng = random.Random(7)
    series = [[5] * 6, [3], [0, 0, 9, 9], [1, 2, 1, 2, 1, 2], [0, 0, 0, 50, 50, 50, 0, 0, 0]]
    series += [[rng.choice([0, 40, 90]) + rng.randint(0, 9) for _ in range(rng.randint(2, 10))] for _ in range(40)]
    series += [sorted(rng.randint(0, 60) // 20 * 30 for _ in range(11)) for _ in range(10)]
    for values in series:
        assert levels(values) == plain_levels(values)


def test_levels_cover_every_week(spark):
    feed = read_feed_lines(spark, sf_dir("sf0.01"))
    weeks = {r.week: r.deaths for r in weekly_deaths_trend(feed).collect()}
    runs = sorted(death_level_changes(feed).collect())
    assert sum(r.weeks for r in runs) == len(weeks)
    for run in runs:
        inside = [d for w, d in weeks.items() if run.from_week <= w <= run.to_week]
        assert len(inside) == run.weeks and abs(sum(inside) / len(inside) - run.mean_deaths) < 1e-9
    assert death_level_changes(feed.limit(0)).count() == 0
