"""Patterns in crashes and over time: factors that go with fatal crashes, and levels of reported deaths."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.feed_jobs import weekly_deaths_trend
from crashlens.plans.refined import fatal_crashes
from crashlens.sources.tables import crash_tables, read_feed_lines
from crashlens.storage import redealt, stored

FACTORS = ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"]


def fatal_factor_combinations(units: DataFrame, persons: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sets of two or more contributing factors that occur more often in fatal crashes than in others.

    A crash has the factors of all its units; NULL and 'NA' are none.  Crashes with the same factors are
    counted first, so what follows depends on the number of different sets.  Each
    set is then taken apart by its first factor, its first two, and so on: a
    beginning that occurs in fewer than ``least_share`` of all crashes is dropped with
    everything that continues it, and the search ends when none is left.
    Columns: factors (in binary order), crashes, fatal_crashes, lift (fatal share
    against that of all crashes, above 1).
    """
    named = F.array_compact(F.array(*[F.when(F.col(c) != "NA", F.col(c)) for c in FACTORS]))
    crashes = units.where("CRASH_ID is not null").groupBy("CRASH_ID").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(named)))).alias("rest"))
    fatal = redealt(fatal_crashes(persons).select("CRASH_ID").distinct(), "CRASH_ID").withColumn("fatal", F.lit(1))
    sets = stored(
        crashes.join(fatal, "CRASH_ID", "left").groupBy("rest").agg(F.count(F.lit(1)).alias("crashes"), F.count("fatal").alias("fatal_crashes")), "factor-sets"
    )
    every, dead = sets.agg(F.sum("crashes"), F.sum("fatal_crashes")).first()
    every, dead = every or 0, dead or 0
    found, begun = [], sets.withColumn("factors", F.array().cast("array<string>"))
    while True:
        # ``rest`` holds the factors behind the last one of ``factors``.
        longer = begun.select("factors", "rest", "crashes", "fatal_crashes", F.posexplode("rest").alias("place", "factor")).select(
            F.array_append("factors", F.col("factor")).alias("factors"), F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"), "crashes", "fatal_crashes"
        )
        longer = stored(longer.groupBy("factors", "rest").agg(F.sum("crashes").alias("crashes"), F.sum("fatal_crashes").alias("fatal_crashes")), "factor-sets")
        totals = longer.groupBy("factors").agg(F.sum("crashes").alias("crashes"), F.sum("fatal_crashes").alias("fatal_crashes"))
        frequent = stored(totals.where(F.col("crashes") >= least_share * every), "frequent-factors")
        found.append(frequent)
        if frequent.isEmpty():
            break
        begun = longer.join(frequent.select("factors"), "factors", "left_semi")
    lift = (F.col("fatal_crashes") / F.col("crashes")) / (dead / every if dead else 1.0)
    more = F.col("fatal_crashes") * F.lit(every) > F.col("crashes") * F.lit(dead)
    return reduce(DataFrame.union, found).where((F.size("factors") > 1) & more).withColumn("lift", lift)


def levels(values: list[int]) -> list[tuple[int, int]]:
    """(first, last) position of the runs into which ``values`` are best divided.

    A division costs the squared distances from the runs' means, plus 2 * v * ln(n) for each
    run, v being the variance of all n values.  Of equally good ones the one with
    fewest runs counts, then the one whose runs start earlier.
    """
    n = len(values)
    sums, squares = [0], [0]
    for x in values:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)

    def spread(a: int, b: int) -> Fraction:
        return squares[b] - squares[a] - Fraction((sums[b] - sums[a]) ** 2, b - a)

    price = 2 * float(spread(0, n)) / n * log(n) if n else 0.0

    def better(a: tuple, b: tuple) -> bool:
        # Equal numbers of runs are compared exactly.
        if len(a[1]) == len(b[1]):
            return a < b
        costs = [float(cost) + price * len(starts) for cost, starts in (a, b)]
        return len(a[1]) < len(b[1]) if costs[0] == costs[1] else costs[0] < costs[1]

    best: list[tuple[Fraction, tuple[int, ...]]] = [(Fraction(0), ())]
    for end in range(1, n + 1):
        chosen = None
        for start in range(end):
            cost, starts = best[start]
            option = (cost + spread(start, end), (*starts, start))
            if chosen is None or better(option, chosen):
                chosen = option
        best.append(chosen)
    starts = best[n][1]
    return [(a, b - 1) for a, b in zip(starts, [*starts[1:], n])]


def death_level_changes(feed: DataFrame) -> DataFrame:
    """Runs of weeks in which the deaths reported by the feed stayed on one level.

    The deaths are summed by week over the whole feed; the division into levels then
    looks at one number per calendar week, in one task.
    Columns: from_week, to_week (Mondays), weeks, mean_deaths.
    """

    def divide(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week")
        dates, deaths = weeks["week"].tolist(), weeks["deaths"].tolist()
        runs = levels(deaths)
        return pd.DataFrame({
            "from_week": [dates[a] for a, _ in runs], "to_week": [dates[b] for _, b in runs], "weeks": [b - a + 1 for a, b in runs],
            "mean_deaths": [sum(deaths[a : b + 1]) / (b - a + 1) for a, b in runs],
        })

    weeks = weekly_deaths_trend(feed).select("week", "deaths")
    return weeks.groupBy().applyInPandas(divide, "from_week date, to_week date, weeks long, mean_deaths double")


def fatal_factor_combinations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return fatal_factor_combinations(t.units, t.persons)


def death_level_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return death_level_changes(read_feed_lines(spark, data_dir))
