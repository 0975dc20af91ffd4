from __future__ import annotations

import datetime
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from crashlens.sources.schemas import TABLE_NAMES

CRASH_TABLES = [*TABLE_NAMES, "feed_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


def sf_dir(sf: str) -> str:
    return f"{data_root()}/{sf}"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("crashlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(data_dir: str, sql: str, tables=CRASH_TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
