"""Crashes linked through the vehicles they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.plans.quality import valid_vin_units
from crashlens.sources.tables import crash_tables


def vin_linked_crash_components(units: DataFrame) -> DataFrame:
    """Crashes grouped into components linked by shared valid VINs.

    Placeholder and malformed VINs never link; an unlinked crash is a
    component of its own.  The component id is the smallest crash id of the
    component; its size is counted per component and joined back, so a giant
    component is never gathered into one window partition.
    Columns: CRASH_ID, component_id, component_size.
    """
    nodes = units.select("CRASH_ID")
    links = valid_vin_units(units).select("CRASH_ID", "VIN")
    labels = connected_components(nodes, links, "CRASH_ID", "VIN")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("CRASH_ID", "component_id", "component_size")


def vin_linked_crash_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vin_linked_crash_components(crash_tables(spark, data_dir).units)
