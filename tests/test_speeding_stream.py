"""The running count of speeding charges keeps its small state in few parts."""

from __future__ import annotations

import os
import tempfile

from crashlens.sources.schemas import PERSONS
from crashlens.streaming import jobs


def test_state_has_no_more_parts_than_cores(spark):
    work = tempfile.mkdtemp(prefix="crashlens-speeding-")
    # Made-up charges and persons.
    charges = spark.createDataFrame([("a", 1, 1, "SPEEDING"), ("a", 1, 1, "NO BELT")], "CRASH_ID string, UNIT_NBR int, PRSN_NBR int, CHARGE string")
    charges.write.parquet(f"{work}/landing")
    person = {"CRASH_ID": "a", "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_LIC_STATE_ID": "TX"}
    persons = spark.createDataFrame([tuple(person.get(n) for n in PERSONS.fieldNames())], PERSONS)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        stream = jobs.read_landing(spark, f"{work}/landing", charges.schema)
        jobs.start_speeding_state_counts(stream, persons, f"{work}/out", f"{work}/ckpt").awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert [tuple(r) for r in jobs.speeding_state_counts_result(spark, f"{work}/out").collect()] == [("TX", 1)]
    parts = [part for part in os.listdir(f"{work}/ckpt/state/0") if part.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
