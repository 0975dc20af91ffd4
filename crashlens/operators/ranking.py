"""Ranking operators: top-k by count, rank slices and per-group winners.

Ties are broken the same way everywhere: measure descending, then key ascending
in binary string order, NULLs last in both.  That makes every cut repeatable.
A sort followed by a limit plans as ``TakeOrderedAndProject``: each partition
keeps its own k best rows and only those reach the final merge, so the top-k
of a huge table never sorts the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def count_order(measure: str, key: str | Sequence[str]) -> list[Column]:
    """Measure descending, then each key column ascending, NULLs last."""
    return [F.desc_nulls_last(measure)] + [F.asc_nulls_last(k) for k in _names(key)]


def group_count(df: DataFrame, key: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; NULL forms a group.  Partially aggregated before the shuffle."""
    return df.groupBy(*_names(key)).agg(F.count(F.lit(1)).alias(name))


def top_k(counts: DataFrame, measure: str, key: str | Sequence[str], k: int) -> DataFrame:
    """The first k rows of an aggregated frame in count order."""
    return counts.orderBy(*count_order(measure, key)).limit(k)


def top_k_by_count(df: DataFrame, key: str | Sequence[str], k: int, name: str = "count") -> DataFrame:
    """The k most frequent key values with their row counts."""
    return top_k(group_count(df, key, name), name, key, k)


def rank_slice(counts: DataFrame, measure: str, key: str, lo: int, hi: int, rank_name: str = "rn") -> DataFrame:
    """Positions lo..hi (1-based, inclusive) of the count order, with the position.

    Only the first ``hi`` rows are ever numbered, so the single-partition window
    sees at most ``hi`` rows however large the input is.
    """
    order = count_order(measure, key)
    head = counts.orderBy(*order).limit(hi)
    numbered = head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return numbered.where(F.col(rank_name) >= lo)


def number_rows(counts: DataFrame, measure: str, key: str, rank_name: str = "rn") -> DataFrame:
    """Number every row of a small aggregated frame in count order.

    Meant for frames with one row per category (makes, states), whose size is
    bounded by the number of distinct labels rather than by the data.
    """
    return counts.withColumn(rank_name, F.row_number().over(Window.orderBy(*count_order(measure, key))))


def top_per_group(df: DataFrame, group: str | Sequence[str], measure: str) -> DataFrame:
    """Each group's rows whose measure equals the group's highest, ties all kept.

    Spark infers a per-group limit from the rank filter and applies it before
    the window's shuffle, so only candidate rows are exchanged.
    """
    w = Window.partitionBy(*_names(group)).orderBy(F.desc(measure))
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
