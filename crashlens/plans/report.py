"""The crash analysis report: all answers to the crash questions from one load of the tables.

The six tables are loaded once and every answer is built from the same
DataFrames, then stacked into one long table, so the whole report is one Spark
job: identical sub-plans (the speeding-state ranking, the colour ranking)
are planned once and their exchanges reused, and nothing is collected to the
driver between answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.ranking import count_order
from crashlens.plans import questions as q
from crashlens.sources.tables import CrashTables, crash_tables

REPORT_COLUMNS = "answer string, position int, item string, value bigint"

# Key columns are written as JSON with NULL keys kept, so a NULL group reads {"VEH_MAKE_ID":null}.
_JSON = {"ignoreNullFields": "false"}


def _item(*key: str):
    return F.to_json(F.struct(*key), _JSON).alias("item")


def _ranked(name: str, df: DataFrame, key: list[str], value: str) -> DataFrame:
    """A top-k answer (at most a few dozen rows) with its position in count order."""
    order = count_order(value, key)
    return df.select(
        F.lit(name).alias("answer"),
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        _item(*key),
        F.col(value).cast("bigint").alias("value"),
    )


def _scalar(name: str, df: DataFrame, value: str) -> DataFrame:
    return df.select(
        F.lit(name).alias("answer"),
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("item"),
        F.col(value).cast("bigint").alias("value"),
    )


def _unordered(name: str, df: DataFrame, key: list[str], value: str | None) -> DataFrame:
    return df.select(
        F.lit(name).alias("answer"),
        F.lit(None).cast("int").alias("position"),
        _item(*key),
        (F.col(value).cast("bigint") if value else F.lit(None).cast("bigint")).alias("value"),
    )


def answers(t: CrashTables) -> dict[str, DataFrame]:
    """The answer to each crash question, by the question's name."""
    return {
        "male_fatality_crashes": q.male_fatality_crashes(t.persons),
        "two_wheeler_count": q.two_wheeler_count(t.units),
        "top_makes_fatal_no_airbag": q.top_makes_fatal_no_airbag(t.persons, t.units),
        "licensed_hit_and_run": q.licensed_hit_and_run(t.persons, t.units),
        "top_state_non_female": q.top_state_non_female(t.persons),
        "makes_by_injury_rank": q.makes_by_injury_rank(t.units),
        "top_ethnicity_by_body_style": q.top_ethnicity_by_body_style(t.persons, t.units),
        "top_alcohol_zips": q.top_alcohol_zips(t.persons),
        "insured_severe_no_property": q.insured_severe_no_property(t.damages, t.units),
        "top_speeding_states": q.top_speeding_states(t.charges, t.persons),
        "top_vehicle_colors": q.top_vehicle_colors(t.units),
        "speeding_persons": q.speeding_persons(t.charges),
        "top_makes_speeding": q.top_makes_speeding(t.charges, t.persons, t.units),
    }


def labelled_answers(t: CrashTables) -> DataFrame:
    """All answers in one table: question, label_1 to label_3 (its key columns as text) and value.

    ``value`` is the answer's count or rank; persons charged with speeding have none.
    """
    report = None
    for question, answer in answers(t).items():
        *labels, value = answer.columns if question != "speeding_persons" else [*answer.columns, None]
        texts = [F.col(c).cast("string") for c in labels] + [F.lit(None).cast("string")] * (3 - len(labels))
        part = answer.select(
            F.lit(question).alias("question"),
            *(text.alias(f"label_{i}") for i, text in enumerate(texts, 1)),
            (F.col(value) if value else F.lit(None)).cast("bigint").alias("value"),
        )
        report = report.union(part) if report else part
    return report


def crash_analysis_report(t: CrashTables) -> DataFrame:
    """All thirteen answers to the crash questions as one long table.

    One row per answer row: ``answer`` names the question, ``position`` is the
    rank within a ranked answer, ``item`` holds the answer's key columns as
    JSON and ``value`` its count (the position itself for the rank slice).
    Columns: answer, position, item, value.
    """
    found = answers(t)
    parts = [
        _scalar("male_fatality_crashes", found["male_fatality_crashes"], "crash_count"),
        _scalar("two_wheeler_count", found["two_wheeler_count"], "unit_count"),
        _ranked("top_makes_fatal_no_airbag", found["top_makes_fatal_no_airbag"], ["VEH_MAKE_ID"], "count"),
        _scalar("licensed_hit_and_run", found["licensed_hit_and_run"], "unit_count"),
        _ranked("top_state_non_female", found["top_state_non_female"], ["DRVR_LIC_STATE_ID"], "count"),
        found["makes_by_injury_rank"].select(
            F.lit("makes_by_injury_rank").alias("answer"),
            F.col("rn").alias("position"),
            _item("VEH_MAKE_ID"),
            F.col("rn").cast("bigint").alias("value"),
        ),
        _unordered(
            "top_ethnicity_by_body_style",
            found["top_ethnicity_by_body_style"],
            ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"],
            "count",
        ),
        _ranked("top_alcohol_zips", found["top_alcohol_zips"], ["DRVR_ZIP"], "count"),
        _scalar("insured_severe_no_property", found["insured_severe_no_property"], "crash_count"),
        _ranked("top_speeding_states", found["top_speeding_states"], ["DRVR_LIC_STATE_ID"], "count"),
        _ranked("top_vehicle_colors", found["top_vehicle_colors"], ["VEH_COLOR_ID"], "count"),
        _unordered("speeding_persons", found["speeding_persons"], ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"], None),
        _ranked("top_makes_speeding", found["top_makes_speeding"], ["VEH_MAKE_ID"], "count"),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def crash_analysis_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash_analysis_report(crash_tables(spark, data_dir))
