"""Casualty figures that can be published without pointing at single people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.schemas import PERSON_KEY
from crashlens.sources.tables import crash_tables
from crashlens.storage import redealt, stored

GROUP = ["age_band", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "zip_area"]


def _casualties(rows: DataFrame) -> DataFrame:
    """One row per person and group they appear in, with whether the group records them as killed."""
    return rows.groupBy(*GROUP, *PERSON_KEY).agg(F.max("killed").alias("killed"))


def persons_public_release(persons: DataFrame, least: int = 10) -> DataFrame:
    """Persons and deaths by age band, gender, ethnicity and ZIP area, in groups of at least ``least`` people.

    Groups that are too small for a five-digit ZIP area are tried again with its
    first three digits and then without an area; what is still too small is
    withheld.  People are counted by their key, so repeated rows change nothing;
    rows with an incomplete key are left out.
    Columns: age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip_area, persons, killed.
    """
    age, driver_zip = F.col("PRSN_AGE"), F.col("DRVR_ZIP")
    rows = persons.dropna(subset=PERSON_KEY).select(
        F.when(age.between(0, 120), age - age % 10).cast("int").alias("age_band"),
        "PRSN_GNDR_ID",
        "PRSN_ETHNICITY_ID",
        F.when(driver_zip.rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), driver_zip.substr(1, 5)).alias("zip_area"),
        *PERSON_KEY,
        F.coalesce(F.col("PRSN_INJRY_SEV_ID") == "KILLED", F.lit(False)).cast("int").alias("killed"),
    )
    left = stored(_casualties(rows), "casualties")
    published = []
    for digits in (5, 3, 0):
        if digits < 5:
            area = F.col("zip_area").substr(1, digits) if digits else F.lit(None).cast("string")
            left = stored(_casualties(left.withColumn("zip_area", area)), "casualties")
        groups = left.where("zip_area is not null") if digits else left
        counted = groups.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("persons"), F.sum("killed").alias("killed"))
        published.append(stored(counted.where(F.col("persons") >= least), "published"))
        done = redealt(published[-1].select(*GROUP), "zip_area").toDF(*(f"done_{c}" for c in GROUP))
        same = [F.col(c).eqNullSafe(F.col(f"done_{c}")) for c in GROUP]
        left = left.join(done, same, "left_anti")
    return published[0].union(published[1]).union(published[2])


def persons_public_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons_public_release(crash_tables(spark, data_dir).persons)
