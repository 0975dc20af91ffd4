"""The ten crash questions and the intermediate answers they print.

Each function is pure: DataFrames in, one lazy DataFrame out, no action.  The
semantics are exact: text matches are case-sensitive and untrimmed, 'NA' and
'UNKNOWN' are ordinary values, NULL forms its own group, and repeated rows count
again wherever rows are counted.

Counting the rows of an inner join is done with :func:`pair_counts`, which
multiplies per-key counts instead of building every pair, and top-k lists used
as filters are broadcast only because a limit bounds their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import damage_level, injury_total, is_speeding_charge
from crashlens.operators.joins import keep_top_members, pair_counts, with_match
from crashlens.operators.ranking import rank_slice, top_k, top_k_by_count, top_per_group
from crashlens.sources.schemas import PERSON_KEY, UNIT_KEY
from crashlens.sources.tables import crash_tables

# Licence classes that do not count as a valid licence.
EXCLUDED_LICENCE_CLASSES = ["NA", "UNKNOWN", "UNLICENSED"]


def _scalar(df: DataFrame, name: str) -> DataFrame:
    """Row count of ``df`` as a one-row frame; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def male_deaths_per_crash(persons: DataFrame) -> DataFrame:
    """Male dead of every crash that has any, summed over person rows.  Columns: CRASH_ID, male_deaths."""
    killed = (F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > 0)
    return persons.where(killed).groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").alias("male_deaths"))


def male_fatality_crashes(persons: DataFrame, min_deaths_exclusive: int = 2) -> DataFrame:
    """Crashes whose male dead, summed over person rows, exceed the threshold.

    A NULL CRASH_ID forms its own group.  Columns: crash_count.
    """
    return _scalar(male_deaths_per_crash(persons).where(F.col("male_deaths") > min_deaths_exclusive), "crash_count")


def two_wheeler_count(units: DataFrame) -> DataFrame:
    """Unit rows whose body style contains MOTORCYCLE (case-sensitive).  Columns: unit_count."""
    return _scalar(units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE")), "unit_count")


def top_makes_fatal_no_airbag(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top makes of the units whose driver was killed with the airbag not deployed.

    Each (person, unit) pair with the same unit key counts once.
    Columns: VEH_MAKE_ID, count.
    """
    drivers = persons.where(
        (F.col("PRSN_TYPE_ID") == "DRIVER")
        & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
        & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    )
    counts = pair_counts(drivers, units, UNIT_KEY, right_groups=["VEH_MAKE_ID"])
    return top_k(counts, "count", "VEH_MAKE_ID", k)


def licensed_drivers_by_class(persons: DataFrame) -> DataFrame:
    """Drivers whose licence class is present and not an excluded class."""
    return persons.where(
        (F.col("PRSN_TYPE_ID") == "DRIVER") & ~F.col("DRVR_LIC_CLS_ID").isin(EXCLUDED_LICENCE_CLASSES)
    )


def licensed_hit_and_run(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Driver-unit pairs with a valid licence class and a hit-and-run unit.  Columns: unit_count."""
    hit_and_run = units.where(F.col("VEH_HNR_FL") == "Y")
    pairs = pair_counts(licensed_drivers_by_class(persons), hit_and_run, UNIT_KEY, by=[], name="n")
    return pairs.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("unit_count"))


def top_state_non_female(persons: DataFrame) -> DataFrame:
    """Licence state with the most person rows of known, non-female gender.

    Columns: DRVR_LIC_STATE_ID, count.
    """
    return top_k_by_count(persons.where(F.col("PRSN_GNDR_ID") != "FEMALE"), "DRVR_LIC_STATE_ID", 1)


def injury_sums_by_make(units: DataFrame) -> DataFrame:
    """Per make, the sum of the row injury totals (NULL totals skipped)."""
    return units.groupBy("VEH_MAKE_ID").agg(F.sum(injury_total()).alias("injuries"))


def makes_by_injury_rank(units: DataFrame, lo: int = 3, hi: int = 5) -> DataFrame:
    """Makes at positions lo..hi by summed injuries plus deaths.  Columns: VEH_MAKE_ID, rn."""
    return rank_slice(injury_sums_by_make(units), "injuries", "VEH_MAKE_ID", lo, hi).select("VEH_MAKE_ID", "rn")


def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per body style, the ethnicity with most person-unit pairs of the same crash, ties kept.

    Every person pairs with every unit of the crash (unit numbers ignored).
    Columns: VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count.
    """
    counts = pair_counts(persons, units, ["CRASH_ID"], ["PRSN_ETHNICITY_ID"], ["VEH_BODY_STYL_ID"])
    return top_per_group(counts, "VEH_BODY_STYL_ID", "count").select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count"
    )


def top_alcohol_zips(persons: DataFrame, k: int = 5) -> DataFrame:
    """Top driver ZIP codes among persons whose alcohol result is exactly 'Positive'.

    Columns: DRVR_ZIP, count.
    """
    return top_k_by_count(persons.where(F.col("PRSN_ALC_RSLT_ID") == "Positive"), "DRVR_ZIP", k)


def crash_damage_flags(units: DataFrame, min_level_exclusive: int = 4) -> DataFrame:
    """One row per crash with two flags: some unit is damaged above the level on
    both scales, and some unit is an insured car."""
    severe = (damage_level("VEH_DMAG_SCL_1_ID") > min_level_exclusive) & (
        damage_level("VEH_DMAG_SCL_2_ID") > min_level_exclusive
    )
    insured_car = F.col("VEH_BODY_STYL_ID").contains("CAR") & (F.col("FIN_RESP_TYPE_ID") != "NA")
    return (
        units.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(
            F.bool_or(F.coalesce(severe, F.lit(False))).alias("severe"),
            F.bool_or(F.coalesce(insured_car, F.lit(False))).alias("insured_car"),
        )
    )


def insured_severe_no_property(damages: DataFrame, units: DataFrame, min_level_exclusive: int = 4) -> DataFrame:
    """Crashes with a NULL damaged-property row, a unit damaged above the level on
    both scales and an insured car unit (possibly another unit).

    ``units`` is scanned once and grouped per crash, instead of joining two
    filtered copies and de-duplicating the product.  Columns: crash_count.
    """
    flags = crash_damage_flags(units, min_level_exclusive).where(F.col("severe") & F.col("insured_car"))
    no_property = damages.where(F.col("DAMAGED_PROPERTY").isNull()).select("CRASH_ID")
    return _scalar(with_match(flags, no_property, "CRASH_ID"), "crash_count")


def speeding_charges(charges: DataFrame) -> DataFrame:
    """Charge rows whose text contains SPEED, matched case-sensitively."""
    return charges.where(is_speeding_charge("CHARGE"))


def _complete(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def top_speeding_states(charges: DataFrame, persons: DataFrame, k: int = 25) -> DataFrame:
    """Top driver licence states by speeding charges paired with the charged person.

    Columns: DRVR_LIC_STATE_ID, count.
    """
    counts = pair_counts(speeding_charges(charges), persons, PERSON_KEY, right_groups=["DRVR_LIC_STATE_ID"])
    return top_k(counts, "count", "DRVR_LIC_STATE_ID", k)


def top_vehicle_colors(units: DataFrame, k: int = 10) -> DataFrame:
    """The most frequent colour codes over all unit rows.  Columns: VEH_COLOR_ID, count."""
    return top_k_by_count(units, "VEH_COLOR_ID", k)


def speeding_persons(charges: DataFrame) -> DataFrame:
    """Distinct person keys with at least one speeding charge (NULL parts kept)."""
    return speeding_charges(charges).select(*PERSON_KEY).distinct()


def licensed_drivers_by_type(persons: DataFrame) -> DataFrame:
    """Drivers whose licence type is a plain driver licence."""
    return persons.where((F.col("PRSN_TYPE_ID") == "DRIVER") & (F.col("DRVR_LIC_TYPE_ID") == "DRIVER LICENSE"))


def top_makes_speeding(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    k: int = 5,
    top_colors: int = 10,
    top_states: int = 25,
) -> DataFrame:
    """Top makes of licensed speeding drivers' units with a top colour and a top speeding state.

    Speeding persons pair with licensed-driver rows of the same person key,
    then with unit rows of the same unit key; repeated rows multiply.  The
    colour and state lists are top-k results, broadcast as bounded filters.
    Columns: VEH_MAKE_ID, count.
    """
    colors = top_vehicle_colors(units, top_colors)
    states = top_speeding_states(charges, persons, top_states)
    speeders = speeding_charges(charges).where(_complete(*PERSON_KEY)).select(*PERSON_KEY)
    drivers = with_match(licensed_drivers_by_type(persons), speeders, PERSON_KEY)
    drivers = keep_top_members(drivers, states, "DRVR_LIC_STATE_ID")
    colored_units = keep_top_members(units, colors, "VEH_COLOR_ID")
    counts = pair_counts(drivers, colored_units, UNIT_KEY, right_groups=["VEH_MAKE_ID"])
    return top_k(counts, "count", "VEH_MAKE_ID", k)


def damage_levels(units: DataFrame) -> DataFrame:
    """Per unit row, the numeric level of both damage-scale labels.

    Columns: CRASH_ID, UNIT_NBR, level_1, level_2.
    """
    return units.select(
        "CRASH_ID",
        "UNIT_NBR",
        damage_level("VEH_DMAG_SCL_1_ID").alias("level_1"),
        damage_level("VEH_DMAG_SCL_2_ID").alias("level_2"),
    )


def unit_injury_totals(units: DataFrame) -> DataFrame:
    """Per unit row, injuries plus deaths, NULL when any term is NULL.

    Columns: CRASH_ID, UNIT_NBR, VEH_MAKE_ID, injury_total.
    """
    return units.select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", injury_total().alias("injury_total"))


# Jobs over an extract folder: each takes (spark, data_dir) and returns the answer.


def male_fatality_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return male_fatality_crashes(crash_tables(spark, data_dir).persons)


def two_wheeler_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return two_wheeler_count(crash_tables(spark, data_dir).units)


def top_makes_fatal_no_airbag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return top_makes_fatal_no_airbag(t.persons, t.units)


def licensed_hit_and_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return licensed_hit_and_run(t.persons, t.units)


def top_state_non_female_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_state_non_female(crash_tables(spark, data_dir).persons)


def makes_by_injury_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return makes_by_injury_rank(crash_tables(spark, data_dir).units)


def top_ethnicity_by_body_style_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return top_ethnicity_by_body_style(t.persons, t.units)


def top_alcohol_zips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_alcohol_zips(crash_tables(spark, data_dir).persons)


def insured_severe_no_property_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return insured_severe_no_property(t.damages, t.units)


def top_speeding_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return top_speeding_states(t.charges, t.persons)


def top_vehicle_colors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_vehicle_colors(crash_tables(spark, data_dir).units)


def speeding_persons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return speeding_persons(crash_tables(spark, data_dir).charges)


def top_makes_speeding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return top_makes_speeding(t.charges, t.persons, t.units)


def damage_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return damage_levels(crash_tables(spark, data_dir).units)


def unit_injury_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_injury_totals(crash_tables(spark, data_dir).units)

