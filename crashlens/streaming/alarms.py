"""Alarms for feed files that have not arrived by their deadline.

The latest arrival of any file is the clock.  Every micro-batch tells all table kinds
the time, so a kind whose files stopped coming, or never came, is alarmed as well.  The state of a
kind holds, for each expected date, the first arrival and whether the alarm was raised.
It is kept in the query's checkpoint, so no alarm is raised twice, across restarts too.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from crashlens.sources import feed as feedlib
from crashlens.sources.schemas import TABLE_NAMES
from crashlens.streaming.batch_log import read_batches, write_batch
from crashlens.streaming.jobs import _start

ALARM_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("extract_date", DateType()),
    StructField("raised", BooleanType()),
    StructField("arrived", LongType()),
])
DAY = 86_400_000_000
NEVER = -1


def _arrivals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First arrival per kind and date in a task's lines, and the time for every kind."""
    seen, clock = None, None
    for lines in batches:
        if len(lines):
            clock = max(lines["arrived"].max(), clock or lines["arrived"].max())
            first = lines.groupby(["table_name", "day"], as_index=False)["arrived"].min()
            seen = first if seen is None else pd.concat([seen, first]).groupby(["table_name", "day"], as_index=False)["arrived"].min()
    if seen is not None:
        times = pd.DataFrame({"table_name": TABLE_NAMES, "day": NEVER, "arrived": clock})
        yield pd.concat([seen[seen["table_name"].isin(TABLE_NAMES)], times])


def start_missing_feed_alarms(
    feed: DataFrame, out_dir: str, checkpoint_dir: str, since: date, until: date, days: int = 2, available_now: bool = True
) -> StreamingQuery:
    """Raise an alarm for every table kind and date from ``since`` to ``until`` whose file is late.

    A file's deadline is 00:00 UTC ``days`` days after its extract date.  The alarm is raised
    by the first batch whose clock reaches the deadline, unless such a file arrived before it.
    Files that come late are noted beside their alarm, which stays.
    """
    start, n = (since - date(1970, 1, 1)).days, (until - since).days + 1

    def judge(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        clock, first, raised = state.get if state.exists else (NEVER, [NEVER] * n, [False] * n)
        first, raised, news = list(first), list(raised), {}
        for lines in batches:
            for day, arrived in zip(lines["day"].tolist(), lines["arrived"].tolist()):
                clock, place = max(clock, arrived), day - start
                if day != NEVER and 0 <= place < n and (first[place] == NEVER or arrived < first[place]):
                    first[place] = arrived
                    if raised[place]:
                        news[place] = False
        for place in range(n):
            deadline = (start + place + days) * DAY
            if not raised[place] and clock >= deadline and not NEVER < first[place] < deadline:
                raised[place] = news[place] = True
        state.update((clock, first, raised))
        yield pd.DataFrame({
            "table_name": pd.Series([key[0]] * len(news), dtype=object),
            "extract_date": pd.Series([since + timedelta(p) for p in news], dtype=object),
            "raised": pd.Series(list(news.values()), dtype=bool),
            "arrived": pd.Series([first[p] for p in news], dtype="int64"),
        })

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/alarms", batch_id)

    day = F.coalesce(F.unix_date(feedlib.extract_date("file_name")), F.lit(NEVER)).cast("long")
    lines = feed.select(feedlib.file_kind("file_name").alias("table_name"), day.alias("day"), F.unix_micros("arrived_at").alias("arrived"))
    arrivals = lines.mapInPandas(_arrivals, "table_name string, day long, arrived long")
    alarms = arrivals.groupBy("table_name").applyInPandasWithState(
        judge, ALARM_SCHEMA, "clock long, first array<long>, raised array<boolean>", "append", GroupStateTimeout.NoTimeout
    )
    return _start(alarms, sink, checkpoint_dir, "append", available_now, len(TABLE_NAMES))


def missing_feed_alarms(spark: SparkSession, out_dir: str, days: int = 2) -> DataFrame:
    """Alarms raised so far, with the first arrival of such a file (NULL if none came).

    Columns: table_name, extract_date, deadline, arrived_at.
    """
    news = read_batches(spark, f"{out_dir}/alarms", ALARM_SCHEMA)
    came = F.min(F.when(F.col("arrived") != NEVER, F.col("arrived")))
    deadline = F.timestamp_seconds((F.unix_date("extract_date") + days).cast("long") * 86400)
    return news.groupBy("table_name", "extract_date").agg(F.timestamp_micros(came).alias("arrived_at")).select(
        "table_name", "extract_date", deadline.alias("deadline"), "arrived_at"
    )
