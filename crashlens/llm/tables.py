"""The text tables of a data folder, and small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each value of a string column, one at a time; null reads as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def slices(batches: Iterable[pa.RecordBatch], text: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into runs of rows whose texts (column ``text``) take about ``max_bytes``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes) // max_bytes
        starts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)] if len(run) else [0]
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(a, b - a)


def keep_rows(docs: DataFrame, text_col: str, judge: Callable[[], Callable[[pa.Array], list[bool]]]) -> DataFrame:
    """The rows of ``docs`` whose text ``judge`` keeps, with all their columns.

    Each task calls ``judge`` once for the function that it then asks about its texts.
    """
    names, at = docs.columns, docs.columns.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keeps = judge()
        for batch in batches:
            kept = batch.filter(pa.array(keeps(batch.column(at)), pa.bool_()))
            yield pa.RecordBatch.from_arrays(kept.columns, names)

    return docs.toDF(*(f"c{i}" for i in range(len(names)))).mapInArrow(scan, docs.schema)
