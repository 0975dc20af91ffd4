"""Micro-batch output: replays add nothing, unfinished attempts are ignored, nothing is deleted."""

from __future__ import annotations

import os
import tempfile

from crashlens.streaming.batch_log import committed_attempts, read_batches, write_batch


def test_replay_and_partial_attempts(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="crashlens-log-"), "t")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    write_batch(first, table, 0)
    # A replay of batch 0 with (equal) rows must not add a second copy.
    write_batch(first, table, 0)
    write_batch(spark.createDataFrame([("c", 3)], "k string, v long"), table, 1)
    # An attempt cut short: files but no commit marker.
    os.makedirs(f"{table}/batch_id=2/attempt=aunfinished")
    first.write.parquet(f"{table}/batch_id=2/attempt=aunfinished/data")
    schema = first.schema
    rows = sorted(tuple(r) for r in read_batches(spark, table, schema).collect())
    assert rows == [("a", 1, 0), ("b", 2, 0), ("c", 3, 1)]
    assert sorted(tuple(r) for r in read_batches(spark, table, schema, before=1).collect()) == [("a", 1, 0), ("b", 2, 0)]
    assert sorted(committed_attempts(spark, table)) == [0, 1]
    assert len(os.listdir(f"{table}/batch_id=0")) == 1
