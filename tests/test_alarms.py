"""Alarms of missing files: raised once, by arrival time, whatever the batches and restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timezone

import pytest

from crashlens.streaming import alarms
from crashlens.streaming.batch_log import read_batches
from crashlens.streaming.jobs import FEED_LINE_SCHEMA, read_landing

KINDS = ["units", "persons", "charges", "damages", "endorsements", "restrictions"]


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


# Made-up deliveries: day 1 in time, day 2 exactly at its deadline, day 3 never, day 4 too late for the clock to judge.
FILES = [
    ("units_20240101_1.csv", at(1, 5)), ("odd.csv", at(2, 5)), ("units_20240102_1.csv", at(4)), ("units_20240102_1.csv", at(4, 9)),
    ("units_20240104_1.csv", at(5, 23)),
]


@pytest.mark.parametrize("cuts", [[5], [1, 3, 5], [2, 4, 5]])
def test_alarms_don_t_depend_on_batches(spark, cuts):
    work = tempfile.mkdtemp(prefix="crashlens-alarms-")
    done = 0
    for cut in cuts:
        rows = [(name, n, "x", arrived) for name, arrived in FILES[done:cut] for n in (1, 2)]
        spark.createDataFrame(rows, FEED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        feed = read_landing(spark, f"{work}/landing", FEED_LINE_SCHEMA)
        # Each delivery is followed by a restart from the checkpoint.
        alarms.start_missing_feed_alarms(feed, f"{work}/out", f"{work}/ckpt", date(2024, 1, 1), date(2024, 1, 4)).awaitTermination()
        done = cut
    found = {(r.table_name, r.extract_date.day): r.arrived_at for r in alarms.missing_feed_alarms(spark, f"{work}/out").collect()}
    others = {(kind, day): None for kind in KINDS[1:] for day in (1, 2, 3)}
    late = at(4).astimezone().replace(tzinfo=None)
    assert found == others | {("units", 2): late, ("units", 3): None}
    raised = read_batches(spark, f"{work}/out/alarms", alarms.ALARM_SCHEMA).where("raised").count()
    assert raised == len(found)
    # Six kinds need no more than six parts of state, however many partitions a shuffle has.
    assert len([part for part in os.listdir(f"{work}/ckpt/state/0") if part.isdigit()]) == len(KINDS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
