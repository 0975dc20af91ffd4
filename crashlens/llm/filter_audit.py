"""What each text filter removes, alone and in every order in which the filters can run.

A filter that seems to remove much may only repeat what an earlier one did.  Each
text is measured once (see ``byte_counts``) and judged by all filters; the audit then
needs no more than the number of texts by part and set of filters failed.  From these
it works out every order: what a filter removes at its step, what it would have
removed had an earlier one not done so, the good and toxic texts lost to it, and its
share over all orders (its Shapley value, times the number of orders).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.byte_counts import count_texts
from crashlens.llm.tables import read, slices, utf8
from crashlens.storage import stored

#: When a text fails each filter, over the columns of ``text_measures``.
FILTERS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * code_points",
    "D": "symbols > 0",
    "E": "is_copy",
}
COUNTED = "words long, distinct_words long, capitals long, code_points long, symbols long"


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(id, part, words, distinct_words, capitals, code_points, symbols, is_copy) of every row of ``docs``.

    Null texts are empty and null parts the empty string.  is_copy tells whether a
    smaller id has the very same text.  A row without an id is a copy of any row with
    one; rows that share an id are no copies of each other.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2, 4 << 20):
            texts = list(utf8(batch.column(2)))
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            counts = count_texts(texts)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], digests, *map(pa.array, counts)], ["id", "part", "digest", *counts._fields])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).cast("string").alias("text"))
    measured = stored(rows.mapInArrow(measure, f"id {kind}, part string, digest binary, {COUNTED}"), "text-measures")
    # The first row of a text is looked up by its id, so many copies of one text meet in no single task.
    first = measured.groupBy("digest").agg(F.min("id").alias("first_id")).withColumnRenamed("digest", "of")
    is_first = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("of"))
    return measured.join(first, is_first, "left").withColumn("is_copy", F.col("of").isNull()).drop("digest", "of", "first_id")


def audit(rows: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """Every order of ``filters`` over ``rows``, which hold part, good, toxic (booleans) and what the filters read.

    A filter is an SQL condition under which a row fails; null counts as passing.  Returns
    one row per part, filter_order (the names joined) and step: kept, removed,
    redundant (failing rows that were removed earlier), unique_fails (rows that
    fail no other filter), good_lost, toxic_lost and shapley (removed, summed over all
    orders).  The number of orders grows with the factorial of the number of filters.
    """
    names = list(filters)
    failed = sum(F.when(F.expr(condition), 1 << n).otherwise(0) for n, condition in enumerate(filters.values()))
    tally = rows.groupBy("part", failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    parts = tally.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("tally"))
    outcomes = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = list(permutations(range(len(names))))
        sets = np.arange(1 << len(names))
        tested = np.array([f for order in orders for f in order])
        own = 1 << tested
        before = np.array([sum(1 << f for f in order[:step]) for order in orders for step in range(len(names))])
        fails = (sets & own[:, None]) != 0
        earlier = (sets & before[:, None]) != 0
        select = lambda rows: rows.astype(np.int64)
        for batch in batches:
            for part, tally in zip(*(c.to_pylist() for c in batch.columns)):
                n, good, toxic = np.zeros((3, len(sets)), np.int64)
                for t in tally:
                    n[t["failed"]], good[t["failed"]], toxic[t["failed"]] = t["n"], t["good"], t["toxic"]
                removed = select(fails & ~earlier) @ n
                shares = np.zeros(len(names), np.int64)
                np.add.at(shares, tested, removed)
                columns = [
                    select(~fails & ~earlier) @ n, removed, select(fails & earlier) @ n, n[own],
                    select(fails & ~earlier) @ good, select(fails & ~earlier) @ toxic, shares[tested],
                ]
                text = ["".join(names[f] for f in order) for order in orders for _ in order]
                steps = np.tile(np.arange(1, len(names) + 1, dtype=np.int32), factorial(len(names)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(text)), pa.array(text), pa.array(steps), *map(pa.array, columns)],
                    ["part", "filter_order", "step", *(c.split()[0] for c in outcomes.split(", "))],
                )

    return parts.mapInArrow(work_out, f"part string, filter_order string, step int, {outcomes}")


def with_labels(measures: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``measures`` with good (quality 1) and toxic (toxic 1); rows without a label are neither."""
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
    known = known.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return measures.join(known, "id", "left")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five standard filters over all documents, by source, in all 120 orders."""
    measures = text_measures(read(spark, data_dir, "documents"))
    return audit(with_labels(measures, read(spark, data_dir, "labels")), FILTERS)
