"""Breakdowns and per-crash summaries of the crash tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import death_time_minutes as parse_death_time
from crashlens.functions.columns import normalised_charge
from crashlens.plans.questions import male_deaths_per_crash
from crashlens.session import new_work_dir
from crashlens.sources.schemas import PERSON_KEY, UNIT_KEY
from crashlens.sources.tables import crash_tables, look_up, write_keyed_table, write_ranged_table

# Injury severity labels and the output column each is counted in.
SEVERITY_COLUMNS = [
    ("killed", "KILLED"),
    ("incapacitating", "INCAPACITATING INJURY"),
    ("non_incapacitating", "NON-INCAPACITATING INJURY"),
    ("possible", "POSSIBLE INJURY"),
    ("not_injured", "NOT INJURED"),
]

MOTORCYCLE_DRIVER = "DRIVER OF MOTORCYCLE TYPE VEHICLE"


def persons_by_severity_and_restraint(persons: DataFrame) -> DataFrame:
    """Person rows per restraint, counted by injury severity; 'other' takes the rest.

    Columns: PRSN_REST_ID, killed, incapacitating, non_incapacitating, possible,
    not_injured, other.
    """
    sev = F.col("PRSN_INJRY_SEV_ID")
    known = [label for _, label in SEVERITY_COLUMNS]
    aggs = [F.count_if(sev == label).alias(name) for name, label in SEVERITY_COLUMNS]
    aggs.append(F.count_if(sev.isNull() | ~sev.isin(known)).alias("other"))
    return persons.groupBy("PRSN_REST_ID").agg(*aggs)


def motorcyclist_helmet_outcomes(persons: DataFrame) -> DataFrame:
    """Motorcycle drivers per helmet status, how many were killed and the share.

    Columns: PRSN_HELMET_ID, riders, killed, killed_share.
    """
    riders = persons.where(F.col("PRSN_TYPE_ID") == MOTORCYCLE_DRIVER)
    return (
        riders.groupBy("PRSN_HELMET_ID")
        .agg(
            F.count(F.lit(1)).alias("riders"),
            F.count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed"),
        )
        .withColumn("killed_share", F.col("killed").cast("double") / F.col("riders"))
    )


def injury_rollup_by_body_and_make(units: DataFrame) -> DataFrame:
    """Units, injuries and deaths per (body style, make), per body style and overall.

    ``level`` is 0 for (body style, make) rows, 1 for body-style subtotals and 2
    for the grand total, so a stored NULL make is never confused with a subtotal.
    Columns: VEH_BODY_STYL_ID, VEH_MAKE_ID, level, units, injuries, deaths.
    """
    rolled = units.rollup("VEH_BODY_STYL_ID", "VEH_MAKE_ID").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("units"),
        F.sum("TOT_INJRY_CNT").alias("injuries"),
        F.sum("DEATH_CNT").alias("deaths"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("VEH_BODY_STYL_ID", "VEH_MAKE_ID", level.alias("level"), "units", "injuries", "deaths")


def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash id found in any table, with row counts, distinct units and deaths.

    Each table is aggregated per crash on its own (map-side combined), the four
    partial summaries are stacked and merged with one more aggregation - no
    chain of outer joins.
    Columns: CRASH_ID, units_rows, distinct_units, persons_rows, deaths,
    charges_rows, damages_rows.
    """
    zero = F.lit(0).cast("bigint")
    cols = ["units_rows", "distinct_units", "persons_rows", "deaths", "charges_rows", "damages_rows"]

    def part(df: DataFrame, **aggs) -> DataFrame:
        agg = df.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(
            *[expr.cast("bigint").alias(name) for name, expr in aggs.items()]
        )
        return agg.select("CRASH_ID", *[F.col(c) if c in aggs else zero.alias(c) for c in cols])

    # Units are first counted per (crash, unit number); the per-crash step then
    # sums rows and counts unit numbers, which avoids a distinct-count expansion.
    unit_numbers = (
        units.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID", "UNIT_NBR")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    stacked = (
        part(unit_numbers, units_rows=F.sum("_n"), distinct_units=F.count("UNIT_NBR"))
        .unionByName(part(persons, persons_rows=F.count(F.lit(1)), deaths=F.coalesce(F.sum("DEATH_CNT"), F.lit(0))))
        .unionByName(part(charges, charges_rows=F.count(F.lit(1))))
        .unionByName(part(damages, damages_rows=F.count(F.lit(1))))
    )
    return stacked.groupBy("CRASH_ID").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def write_crash_summary(summary: DataFrame, path: str) -> None:
    """Store the crash summary as a table keyed (range-partitioned and sorted) by crash id."""
    write_keyed_table(summary, "CRASH_ID", path)


def driver_licence_profile(endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per driver unit, the sorted distinct endorsements and restrictions recorded.

    Columns: CRASH_ID, UNIT_NBR, endorsements, restrictions (arrays of strings).
    """
    e = endorsements.select(*UNIT_KEY, F.col("DRVR_LIC_ENDORS_ID").alias("e"), F.lit(None).cast("string").alias("r"))
    r = restrictions.select(*UNIT_KEY, F.lit(None).cast("string").alias("e"), F.col("DRVR_LIC_RESTRIC_ID").alias("r"))
    both = e.unionByName(r).where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
    return both.groupBy(*UNIT_KEY).agg(
        F.array_sort(F.collect_set("e")).alias("endorsements"),
        F.array_sort(F.collect_set("r")).alias("restrictions"),
    )


def charge_text_counts(charges: DataFrame) -> DataFrame:
    """Charges and distinct charged persons per normalised charge text.

    Columns: charge_norm, charges, persons.
    """
    complete = F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull() & F.col("PRSN_NBR").isNotNull()
    per_person = (
        charges.withColumn("charge_norm", normalised_charge("CHARGE"))
        .groupBy("charge_norm", *PERSON_KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_person.groupBy("charge_norm").agg(
        F.sum("_n").cast("bigint").alias("charges"), F.count_if(complete).alias("persons")
    )


def death_time_minutes(persons: DataFrame) -> DataFrame:
    """Recorded times of death as minutes after midnight.

    Columns: CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_DEATH_TIME, minutes.
    """
    return persons.where(F.col("PRSN_DEATH_TIME").isNotNull()).select(
        *PERSON_KEY, "PRSN_DEATH_TIME", parse_death_time("PRSN_DEATH_TIME").alias("minutes")
    )


def deaths_by_hour(persons: DataFrame) -> DataFrame:
    """Killed persons per hour of the recorded time of death (NULL hour when unreadable).

    Columns: hour, killed.
    """
    dead = persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED")
    hour = F.floor(parse_death_time("PRSN_DEATH_TIME") / 60).cast("int")
    return dead.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("killed"))


def hit_and_run_share_by_plate_state(units: DataFrame) -> DataFrame:
    """Per vehicle plate state, unit rows with a known hit-and-run flag and the share flagged 'Y'.

    Columns: VEH_LIC_STATE_ID, units, hit_and_run, share.
    """
    flagged = units.where(F.col("VEH_HNR_FL").isin("Y", "N"))
    return (
        flagged.groupBy("VEH_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("units"), F.count_if(F.col("VEH_HNR_FL") == "Y").alias("hit_and_run"))
        .withColumn("share", F.col("hit_and_run").cast("double") / F.col("units"))
    )


def deaths_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deaths_by_hour(crash_tables(spark, data_dir).persons)


def hit_and_run_share_by_plate_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_and_run_share_by_plate_state(crash_tables(spark, data_dir).units)


def persons_by_severity_and_restraint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons_by_severity_and_restraint(crash_tables(spark, data_dir).persons)


def motorcyclist_helmet_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return motorcyclist_helmet_outcomes(crash_tables(spark, data_dir).persons)


def injury_rollup_by_body_and_make_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return injury_rollup_by_body_and_make(crash_tables(spark, data_dir).units)


def crash_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return crash_summary(t.units, t.persons, t.charges, t.damages)


def driver_licence_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return driver_licence_profile(t.endorsements, t.restrictions)


def charge_text_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_text_counts(crash_tables(spark, data_dir).charges)


def death_time_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return death_time_minutes(crash_tables(spark, data_dir).persons)


def crash_summary_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of the crashes in which more than two males died, looked up in the stored summary table."""
    t = crash_tables(spark, data_dir)
    path = new_work_dir(spark, "crash-summaries")
    write_ranged_table(crash_summary(t.units, t.persons, t.charges, t.damages), "CRASH_ID", path)
    return look_up(spark, path, "CRASH_ID", male_deaths_per_crash(t.persons).where(F.col("male_deaths") > 2))
