"""Closer readings of the crash questions.

The crash questions are answered as they were originally computed (see
``questions``).  These analyses answer what the questions ask for: booked
motorcycles rather than all motorcycle rows, crashes without any female rather
than non-female people, the unit a person actually sat in, distinct vehicles,
the vehicle's own plate state, and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import damage_level
from crashlens.operators.joins import keep_top_members, pair_counts, with_match, without_match
from crashlens.operators.ranking import number_rows, top_k, top_k_by_count, top_per_group
from crashlens.plans.questions import (
    licensed_drivers_by_class,
    licensed_drivers_by_type,
    speeding_persons,
    top_vehicle_colors,
)
from crashlens.sources.schemas import UNIT_KEY
from crashlens.sources.tables import crash_tables


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def booked_two_wheelers(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct motorcycle units with at least one charge against someone of the unit.

    Columns: unit_count.
    """
    motorcycles = (
        units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE") & _not_null(*UNIT_KEY))
        .select(*UNIT_KEY)
        .distinct()
    )
    booked = with_match(motorcycles, charges.select(*UNIT_KEY), UNIT_KEY)
    return _count_rows(booked, "unit_count")


def crashes_without_female_by_state(persons: DataFrame) -> DataFrame:
    """Per driver licence state, crashes in which no person row is female.

    One shuffle groups each crash with its female flag and its set of states
    (bounded by the people of one crash); the states are then counted.
    Columns: DRVR_LIC_STATE_ID, crash_count.
    """
    per_crash = (
        persons.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(
            F.bool_or(F.coalesce(F.col("PRSN_GNDR_ID") == "FEMALE", F.lit(False))).alias("has_female"),
            F.collect_set("DRVR_LIC_STATE_ID").alias("states"),
        )
        .where(~F.col("has_female"))
    )
    states = per_crash.select(F.explode("states").alias("DRVR_LIC_STATE_ID"))
    return states.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("crash_count"))


def makes_by_total_harm(units: DataFrame) -> DataFrame:
    """Every make ranked by total injuries plus deaths, missing counts taken as zero.

    Columns: VEH_MAKE_ID, harm, rn.
    """
    harm = F.coalesce(F.col("TOT_INJRY_CNT").cast("bigint"), F.lit(0)) + F.coalesce(
        F.col("DEATH_CNT").cast("bigint"), F.lit(0)
    )
    per_make = units.groupBy("VEH_MAKE_ID").agg(F.sum(harm).alias("harm"))
    return number_rows(per_make, "harm", "VEH_MAKE_ID").select("VEH_MAKE_ID", "harm", "rn")


def top_ethnicity_by_body_style_own_unit(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per body style, the most frequent ethnicity among persons of that very unit, ties kept.

    Columns: VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count.
    """
    counts = pair_counts(persons, units, UNIT_KEY, ["PRSN_ETHNICITY_ID"], ["VEH_BODY_STYL_ID"])
    return top_per_group(counts, "VEH_BODY_STYL_ID", "count").select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count"
    )


ALCOHOL_FACTOR_WORDS = ["ALCOHOL", "DRINKING"]
FACTOR_COLUMNS = ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"]


def alcohol_factor_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top driver ZIP codes by crashes where a car unit lists an alcohol-related factor.

    Columns: DRVR_ZIP, crash_count.
    """
    alcohol = F.lit(False)
    for c in FACTOR_COLUMNS:
        for word in ALCOHOL_FACTOR_WORDS:
            alcohol = alcohol | F.coalesce(F.col(c).contains(word), F.lit(False))
    cars = units.where(F.col("VEH_BODY_STYL_ID").contains("CAR") & alcohol & _not_null(*UNIT_KEY))
    drivers = persons.where(F.col("PRSN_TYPE_ID") == "DRIVER").select(*UNIT_KEY, "DRVR_ZIP")
    zips = with_match(drivers, cars.select(*UNIT_KEY).distinct(), UNIT_KEY)
    counts = zips.groupBy("DRVR_ZIP").agg(F.count_distinct("CRASH_ID").alias("crash_count"))
    return top_k(counts, "crash_count", "DRVR_ZIP", k)


def property_shown(damages: DataFrame) -> DataFrame:
    """Damages rows that record actual property: text other than NONE / NO DAMAGE."""
    text = F.upper(F.trim(F.col("DAMAGED_PROPERTY")))
    return damages.where(text.isNotNull() & (text != "") & ~text.isin("NONE", "NO DAMAGE"))


def insured_severe_no_property_same_unit(
    units: DataFrame, damages: DataFrame, min_level_exclusive: int = 4
) -> DataFrame:
    """Crashes with one insured car unit damaged above the level on both scales
    and no damages row showing property (crashes without damages rows qualify).

    Columns: crash_count.
    """
    qualifying = units.where(
        F.col("CRASH_ID").isNotNull()
        & (damage_level("VEH_DMAG_SCL_1_ID") > min_level_exclusive)
        & (damage_level("VEH_DMAG_SCL_2_ID") > min_level_exclusive)
        & F.col("VEH_BODY_STYL_ID").contains("CAR")
        & (F.col("FIN_RESP_TYPE_ID") != "NA")
    ).select("CRASH_ID").distinct()
    clean = without_match(qualifying, property_shown(damages).select("CRASH_ID"), "CRASH_ID")
    return _count_rows(clean, "crash_count")


def top_offence_plate_states(charges: DataFrame, units: DataFrame, k: int = 25) -> DataFrame:
    """Top vehicle plate states by charges (any charge) paired with the charged unit."""
    counts = pair_counts(charges, units, UNIT_KEY, right_groups=["VEH_LIC_STATE_ID"])
    return top_k(counts, "count", "VEH_LIC_STATE_ID", k)


def top_makes_speeding_vehicle_state(
    charges: DataFrame, persons: DataFrame, units: DataFrame, k: int = 5, top_colors: int = 10, top_states: int = 25
) -> DataFrame:
    """Top makes of licensed speeding drivers' units with a top colour and a plate
    state among the states with most charges.  Columns: VEH_MAKE_ID, count."""
    colors = top_vehicle_colors(units, top_colors)
    states = top_offence_plate_states(charges, units, top_states)
    speeders = speeding_persons(charges).where(F.col("CRASH_ID").isNotNull())
    drivers = with_match(licensed_drivers_by_type(persons), speeders, ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"])
    chosen_units = keep_top_members(keep_top_members(units, colors, "VEH_COLOR_ID"), states, "VEH_LIC_STATE_ID")
    counts = pair_counts(drivers, chosen_units, UNIT_KEY, right_groups=["VEH_MAKE_ID"])
    return top_k(counts, "count", "VEH_MAKE_ID", k)


def distinct_hit_and_run_units(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct hit-and-run units whose driver holds a non-excluded licence class.

    Columns: unit_count.
    """
    hnr = units.where((F.col("VEH_HNR_FL") == "Y") & _not_null(*UNIT_KEY)).select(*UNIT_KEY).distinct()
    licensed = licensed_drivers_by_class(persons).select(*UNIT_KEY)
    return _count_rows(with_match(hnr, licensed, UNIT_KEY), "unit_count")


def fatal_crashes(persons: DataFrame) -> DataFrame:
    """Crash ids with some person row whose death count is positive."""
    return persons.where((F.col("DEATH_CNT") > 0) & F.col("CRASH_ID").isNotNull()).select("CRASH_ID").distinct()


def top_factors_in_fatal_crashes(units: DataFrame, persons: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent primary contributing factors on units of fatal crashes.

    Columns: CONTRIB_FACTR_1_ID, count.
    """
    fatal_units = with_match(units, fatal_crashes(persons), "CRASH_ID")
    return top_k_by_count(fatal_units, "CONTRIB_FACTR_1_ID", k)


def booked_two_wheelers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return booked_two_wheelers(t.units, t.charges)


def crashes_without_female_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crashes_without_female_by_state(crash_tables(spark, data_dir).persons)


def makes_by_total_harm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return makes_by_total_harm(crash_tables(spark, data_dir).units)


def top_ethnicity_by_body_style_own_unit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return top_ethnicity_by_body_style_own_unit(t.persons, t.units)


def alcohol_factor_zips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return alcohol_factor_zips(t.units, t.persons)


def insured_severe_no_property_same_unit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return insured_severe_no_property_same_unit(t.units, t.damages)


def top_makes_speeding_vehicle_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return top_makes_speeding_vehicle_state(t.charges, t.persons, t.units)


def distinct_hit_and_run_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return distinct_hit_and_run_units(t.persons, t.units)


def top_factors_in_fatal_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return top_factors_in_fatal_crashes(t.units, t.persons)


def make_death_ratio(units: DataFrame) -> DataFrame:
    """Deaths in each vehicle make against those expected from its units' body styles and model years.

    Rows with a NULL or negative death count are left out.  The expectation gives
    every unit the death rate of all units of its body style and model year.  Units
    are counted per make and stratum first, so only those counts are joined.
    Columns: VEH_MAKE_ID, units, deaths, expected, ratio (NULL when nothing is expected).
    """
    stratum = ["VEH_BODY_STYL_ID", "VEH_MOD_YEAR"]
    counts = units.where(F.col("DEATH_CNT") >= 0).groupBy("VEH_MAKE_ID", *stratum).agg(
        F.count(F.lit(1)).alias("units"), F.sum("DEATH_CNT").alias("deaths")
    )
    rates = counts.groupBy(*[F.col(c).alias(f"of_{c}") for c in stratum]).agg((F.sum("deaths") / F.sum("units")).alias("rate"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in stratum]
    makes = counts.join(rates, same).groupBy("VEH_MAKE_ID").agg(
        F.sum("units").alias("units"), F.sum("deaths").alias("deaths"), F.sum(F.col("units") * F.col("rate")).alias("expected")
    )
    return makes.withColumn("ratio", F.when(F.col("expected") > 0, F.col("deaths") / F.col("expected")))


def make_death_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return make_death_ratio(crash_tables(spark, data_dir).units)
