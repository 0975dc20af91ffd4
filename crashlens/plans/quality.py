"""Data-quality reports: orphans, repeated rows, conflicting versions, value
profiles and vehicle identification numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.joins import without_match
from crashlens.functions.columns import vin_status
from crashlens.sources.schemas import PERSON_KEY, TABLE_NAMES, UNIT_KEY
from crashlens.sources.tables import crash_tables

PLACEHOLDER_VALUES = ["NA", "UNKNOWN"]


def _orphans(child: DataFrame, parent: DataFrame, key: list[str]) -> DataFrame:
    """Child rows with no parent row of equal, non-NULL key (a NULL part never matches)."""
    return without_match(child, parent.select(*key).distinct(), key)


def orphan_person_rows(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Persons rows whose unit is missing from units (all columns kept)."""
    return _orphans(persons, units, UNIT_KEY)


def orphan_charge_rows(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Charges rows whose charged person is missing from persons (all columns kept)."""
    return _orphans(charges, persons, PERSON_KEY)


def orphan_persons(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person keys whose unit is missing, with the number of such rows.

    Columns: CRASH_ID, UNIT_NBR, PRSN_NBR, rows.
    """
    return orphan_person_rows(persons, units).groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("rows"))


def orphan_charges(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Charge keys whose person is missing, with the number of such rows.

    Columns: CRASH_ID, UNIT_NBR, PRSN_NBR, rows.
    """
    return orphan_charge_rows(charges, persons).groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("rows"))


def write_orphan_tables(persons: DataFrame, units: DataFrame, charges: DataFrame, out_dir: str) -> None:
    """Write the orphan person and charge rows as data-quality tables under ``out_dir``."""
    orphan_person_rows(persons, units).write.parquet(f"{out_dir}/orphan_persons")
    orphan_charge_rows(charges, persons).write.parquet(f"{out_dir}/orphan_charges")


def _row_hashes(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of all values of a row, ``_h1`` and ``_h2``; NULL equals NULL.

    Among a trillion different rows the chance that any two share both is below one in 10^14.
    """
    # Hashing passes over NULLs, so each value follows a flag that tells whether it is one.
    values = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*values).alias("_h1"), F.xxhash64(F.lit(1), *values).alias("_h2")]


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of one table (NULL equals NULL).

    Rows are compared by two 64-bit hashes of all their values, so 16 bytes of a row
    are shuffled instead of the row.
    """
    versions = df.select(*_row_hashes(df)).groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    return versions.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per crash table, how many rows exactly repeat another row.

    Columns: table_name, rows, distinct_rows, repeated_rows.
    """
    parts = [duplicate_counts(tables[name], name) for name in TABLE_NAMES]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def unit_key_conflicts(units: DataFrame) -> DataFrame:
    """Unit keys whose rows are not all identical; rows are compared by hashes of all their values.

    Columns: CRASH_ID, UNIT_NBR, rows, versions.
    """
    keyed = units.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
    versions = keyed.select(*UNIT_KEY, *_row_hashes(units)).groupBy(*UNIT_KEY, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*UNIT_KEY)
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def _profile(df: DataFrame, table_name: str, skip: set[str]) -> DataFrame:
    columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in skip]
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    long = df.select(F.explode(F.array(*pairs)).alias("cv")).select("cv.column_name", "cv.value")
    return (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "value",
            "rows",
            (F.col("value").isNull() | F.col("value").isin(PLACEHOLDER_VALUES)).alias("placeholder"),
        )
    )


def category_value_profile(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Frequency of every value of every text column of units and persons.

    Identifiers (CRASH_ID, VIN) are left out.  NULL, 'NA' and 'UNKNOWN' are
    flagged as placeholders.  Each row fans out into one (column, value) pair
    per text column, and the pairs are counted map-side before the shuffle.
    Columns: table_name, column_name, value, rows, placeholder.
    """
    skip = {"CRASH_ID", "VIN"}
    return _profile(units, "units", skip).unionByName(_profile(persons, "persons", skip))


def vin_validation(units: DataFrame) -> DataFrame:
    """Every distinct VIN with its row count and validation status.

    The status is computed once per distinct VIN, after the counting shuffle.
    Columns: VIN, rows, status.
    """
    counts = units.where(F.col("VIN").isNotNull()).groupBy("VIN").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("status", vin_status("VIN"))


def valid_vin_units(units: DataFrame) -> DataFrame:
    """Unit rows whose VIN is valid (17 allowed characters, not a placeholder, right check digit)."""
    return units.where(F.col("VIN").isNotNull() & (vin_status("VIN") == "valid"))


def repeat_vehicles(units: DataFrame) -> DataFrame:
    """Valid VINs seen in at least two crashes.  Columns: VIN, crashes, rows."""
    per_crash = valid_vin_units(units).groupBy("VIN", "CRASH_ID").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_crash.groupBy("VIN")
        .agg(F.count("CRASH_ID").alias("crashes"), F.sum("_n").cast("bigint").alias("rows"))
        .where(F.col("crashes") >= 2)
    )


def orphan_persons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return orphan_persons(t.persons, t.units)


def orphan_charges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return orphan_charges(t.charges, t.persons)


def duplicate_rows_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows_report(crash_tables(spark, data_dir).all())


def unit_key_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_key_conflicts(crash_tables(spark, data_dir).units)


def category_value_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = crash_tables(spark, data_dir)
    return category_value_profile(t.units, t.persons)


def vin_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vin_validation(crash_tables(spark, data_dir).units)


def repeat_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_vehicles(crash_tables(spark, data_dir).units)
