"""Catalogue of the batch analyses that run over an extract folder.

Each entry maps an analysis name to a function of (spark, data_dir) returning
its DataFrame; the command line and the tests look analyses up here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.models import risk
from crashlens.plans import (
    approximate,
    breakdowns,
    death_ranges,
    dependencies,
    feed_jobs,
    matching,
    patterns,
    public_release,
    quality,
    questions,
    refined,
    report,
    steps,
    summary_refresh,
    unit_versions,
    vehicles,
)

Job = Callable[[SparkSession, str], DataFrame]

ANALYSES: dict[str, Job] = {
    # The ten crash questions and their intermediate answers.
    "male_fatality_crashes": questions.male_fatality_crashes_job,
    "two_wheeler_count": questions.two_wheeler_count_job,
    "top_makes_fatal_no_airbag": questions.top_makes_fatal_no_airbag_job,
    "licensed_hit_and_run": questions.licensed_hit_and_run_job,
    "top_state_non_female": questions.top_state_non_female_job,
    "makes_by_injury_rank": questions.makes_by_injury_rank_job,
    "top_ethnicity_by_body_style": questions.top_ethnicity_by_body_style_job,
    "top_alcohol_zips": questions.top_alcohol_zips_job,
    "insured_severe_no_property": questions.insured_severe_no_property_job,
    "top_speeding_states": questions.top_speeding_states_job,
    "top_vehicle_colors": questions.top_vehicle_colors_job,
    "speeding_persons": questions.speeding_persons_job,
    "top_makes_speeding": questions.top_makes_speeding_job,
    "damage_levels": questions.damage_levels_job,
    "unit_injury_totals": questions.unit_injury_totals_job,
    "crash_analysis_report": report.crash_analysis_report_job,
    # Closer readings of the questions.
    "booked_two_wheelers": refined.booked_two_wheelers_job,
    "crashes_without_female_by_state": refined.crashes_without_female_by_state_job,
    "makes_by_total_harm": refined.makes_by_total_harm_job,
    "top_ethnicity_by_body_style_own_unit": refined.top_ethnicity_by_body_style_own_unit_job,
    "alcohol_factor_zips": refined.alcohol_factor_zips_job,
    "insured_severe_no_property_same_unit": refined.insured_severe_no_property_same_unit_job,
    "top_makes_speeding_vehicle_state": refined.top_makes_speeding_vehicle_state_job,
    "make_death_ratio": refined.make_death_ratio_job,
    "make_death_ratio_range": death_ranges.make_death_ratio_range_job,
    "distinct_hit_and_run_units": refined.distinct_hit_and_run_units_job,
    "top_factors_in_fatal_crashes": refined.top_factors_in_fatal_crashes_job,
    # Breakdowns and summaries.
    "persons_by_severity_and_restraint": breakdowns.persons_by_severity_and_restraint_job,
    "motorcyclist_helmet_outcomes": breakdowns.motorcyclist_helmet_outcomes_job,
    "injury_rollup_by_body_and_make": breakdowns.injury_rollup_by_body_and_make_job,
    "crash_summary": breakdowns.crash_summary_job,
    "crash_summary_lookup": breakdowns.crash_summary_lookup_job,
    "driver_licence_profile": breakdowns.driver_licence_profile_job,
    "charge_text_counts": breakdowns.charge_text_counts_job,
    "death_time_minutes": breakdowns.death_time_minutes_job,
    "deaths_by_hour": breakdowns.deaths_by_hour_job,
    "hit_and_run_share_by_plate_state": breakdowns.hit_and_run_share_by_plate_state_job,
    # Data quality.
    "orphan_persons": quality.orphan_persons_job,
    "orphan_charges": quality.orphan_charges_job,
    "duplicate_rows_report": quality.duplicate_rows_report_job,
    "unit_key_conflicts": quality.unit_key_conflicts_job,
    "unit_column_dependencies": dependencies.unit_column_dependencies_job,
    "category_value_profile": quality.category_value_profile_job,
    "vin_validation": quality.vin_validation_job,
    "repeat_vehicles": quality.repeat_vehicles_job,
    "fatal_factor_combinations": patterns.fatal_factor_combinations_job,
    "death_level_changes": patterns.death_level_changes_job,
    "mistyped_vins": matching.mistyped_vins_job,
    "crashes_entered_twice": matching.crashes_entered_twice_job,
    "vin_linked_crash_components": vehicles.vin_linked_crash_components_job,
    # Feed lines.
    "csv_typed_scan": feed_jobs.csv_typed_scan_job,
    "feed_line_validation": feed_jobs.feed_line_validation_job,
    "units_feed_upsert": feed_jobs.units_feed_upsert_job,
    "units_current_version": unit_versions.units_current_version_job,
    "units_history": unit_versions.units_history_job,
    "unit_as_of_person_arrival": unit_versions.unit_as_of_person_arrival_job,
    "answers_after_feed": summary_refresh.answers_after_feed_job,
    "crash_summary_refresh": summary_refresh.crash_summary_refresh_job,
    "persons_feed_upsert": feed_jobs.persons_feed_upsert_job,
    "feed_lateness_by_day": feed_jobs.feed_lateness_by_day_job,
    "weekly_deaths_trend": feed_jobs.weekly_deaths_trend_job,
    "persons_public_release": public_release.persons_public_release_job,
    # Approximate statistics.
    "approx_distinct_crashes_by_state": approximate.approx_distinct_crashes_by_state_job,
    "approx_make_heavy_hitters": approximate.approx_make_heavy_hitters_job,
    "approx_age_percentiles_by_severity": approximate.approx_age_percentiles_by_severity_job,
    "approx_distinct_vins": approximate.approx_distinct_vins_job,
    # Models.
    "fatality_risk_model": risk.fatality_risk_model_job,
    "hit_and_run_model": risk.hit_and_run_model_job,
    # The single steps the questions are built from.
    **steps.STEPS,
}
