"""The units table over time: a stored version per year of the feed, and every value a unit ever had."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.as_of import as_of_join
from crashlens.operators.joins import mark_matches
from crashlens.operators.merge import latest_per_key
from crashlens.plans.feed_jobs import apply_feed, rewrite_table
from crashlens.session import new_work_dir
from crashlens.sources.feed import PROVENANCE, applicable_records, file_kind, first_deliveries, typed_lines
from crashlens.sources.schemas import PERSON_KEY, UNIT_KEY, UNITS
from crashlens.sources.tables import crash_tables, read_feed_lines
from crashlens.storage import redealt, stored

COLUMNS = UNITS.fieldNames()


def _unit_lines(feed: DataFrame) -> DataFrame:
    """The lines of unit files, each at its first arrival."""
    return first_deliveries(feed.where(file_kind("file_name") == "units"))


def utc_year(at: Column) -> Column:
    """The UTC calendar year, whatever the session's time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int")))


def apply_feed_by_year(spark: SparkSession, units: DataFrame, feed: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Store ``units`` at ``table_dir`` and merge the feed into it, one new version per year of arrival.

    Each version is current only once it is complete.  A line counts in the year
    of its first arrival, so a file delivered again changes nothing, even in a
    later year.  Rejected lines go to ``quarantine_dir``.  Returns the last version as read
    back.

    Rows whose key the feed never names are told apart once.  The years are merged into the other
    rows alone, so the whole table isn't shuffled again for each of them.
    """
    current = rewrite_table(spark, units.select(*COLUMNS), table_dir)
    lines = stored(_unit_lines(feed).withColumn("year", utc_year(F.col("arrived_at"))), "unit-lines")
    years = [row.year for row in lines.select("year").distinct().orderBy("year").collect()]
    if not years:
        return current
    rows = stored(mark_matches(current, typed_lines(lines, "units"), UNIT_KEY, "named"), "units-named")
    named_dir = new_work_dir(spark, "named-units")
    rewrite_table(spark, rows.where("named").select(*COLUMNS), named_dir)
    for year in years:
        of_year = lines.where(F.col("year") == year).drop("year")
        merged = apply_feed(spark, "units", named_dir, of_year, quarantine_dir, delivered_once=True)
        current = rewrite_table(spark, rows.where("not named").select(*COLUMNS).union(merged.select(*COLUMNS)), table_dir)
    return current


def _recorded_versions(feed: DataFrame) -> DataFrame:
    """Valid unit records of the feed, one per unit and time of arrival."""
    records = applicable_records(_unit_lines(feed), "units")
    return latest_per_key(records, [*UNIT_KEY, "arrived_at"], ["file_name", "line_no"], [*COLUMNS, "arrived_at"])


def units_history(units: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each unit record, with the time it began (valid_from) and ended (valid_to).

    The rows of ``units`` began before all time (NULL).  Each valid feed record adds a
    version that begins when it arrived; of records of one unit that arrived
    together, the last line of the last file counts.  A version ends when the
    next one of its unit begins; NULL marks the versions that still hold, and rows
    without a whole key never end.
    """
    versions = _recorded_versions(feed)
    # One row per unit and time of delivery is left, so a window over a unit stays small.
    following = F.lead("arrived_at").over(Window.partitionBy(*UNIT_KEY).orderBy("arrived_at"))
    later = versions.select(*COLUMNS, F.col("arrived_at").alias("valid_from"), following.alias("valid_to"))

    whole = reduce(Column.__and__, (F.col(k).isNotNull() for k in UNIT_KEY))
    began, never = F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")
    ends = redealt(versions.groupBy(*UNIT_KEY).agg(F.min("arrived_at").alias("valid_to")), UNIT_KEY[0])
    first = units.where(whole).join(ends, UNIT_KEY, "left").select(*COLUMNS, began, "valid_to")
    return first.union(units.where(~whole).select(*COLUMNS, began, never)).union(later)


SEEN_COLUMNS = ["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "DEATH_CNT"]


def unit_as_of_person_arrival(units: DataFrame, feed: DataFrame) -> DataFrame:
    """Each person record of the feed beside its unit as the units table stood when the record arrived.

    Unit records count from the moment they arrived.  Before the first one of a unit its
    rows in ``units`` hold, so repeated rows there repeat the person record.  Person
    records that were corrected later are listed too; one whose unit was not known
    yet has NULL in the unit columns.
    Columns: file_name, line_no, arrived_at, CRASH_ID, UNIT_NBR, PRSN_NBR, then the
    unit's make, body style, colour and deaths, and valid_from (NULL for rows of ``units``).
    """
    person_lines = first_deliveries(feed.where(file_kind("file_name") == "persons"))
    records = applicable_records(person_lines, "persons").select(*PROVENANCE, *PERSON_KEY)
    versions = _recorded_versions(feed).select(*UNIT_KEY, *SEEN_COLUMNS, F.col("arrived_at").alias("valid_from"))
    found = stored(as_of_join(records, versions, UNIT_KEY, "arrived_at", "valid_from"), "persons-as-of")
    shown = [*SEEN_COLUMNS, "valid_from"]
    corrected = found.where("version is not null").select(*records.columns, *[f"version.{c}" for c in shown])
    given = units.select(*UNIT_KEY, *SEEN_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"))
    first = found.where("version is null").drop("version").join(given, UNIT_KEY, "left")
    return corrected.union(first.select(*records.columns, *shown))


def whole_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feed lines of an extract, corrections of units included."""
    return read_feed_lines(spark, data_dir).unionByName(read_feed_lines(spark, data_dir, "correction_lines"))


def units_current_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The units table after all years of the feed, read back from its last stored version."""
    work = new_work_dir(spark, "units-by-year")
    units = crash_tables(spark, data_dir).units
    return apply_feed_by_year(spark, units, whole_feed(spark, data_dir), f"{work}/units", f"{work}/quarantine")


def units_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all units, written as a table and read back."""
    return stored(units_history(crash_tables(spark, data_dir).units, whole_feed(spark, data_dir)), "units-history")


def unit_as_of_person_arrival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_as_of_person_arrival(crash_tables(spark, data_dir).units, whole_feed(spark, data_dir))
