"""Join operators that keep row multiplicities without materialising pairs.

Many crash questions count the rows of an inner join, where repeated rows on
either side multiply.  Building those pairs is quadratic within a key: a
pile-up crash pairs every person with every unit.  ``pair_counts`` gets the
same numbers by counting the right side per (key, category) first and joining
doing the same on the left, so a key held by a third of all rows joins as one row
per category and the output never grows with the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.storage import redealt


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def side_counts(df: DataFrame, on: Sequence[str], groups: Sequence[str], name: str) -> DataFrame:
    """Rows per (join key, category), keys with a NULL part removed since they never join."""
    cond = None
    for k in on:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).groupBy(*on, *groups).agg(F.count(F.lit(1)).alias(name))


def pair_counts(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    left_groups: str | Sequence[str] = (),
    right_groups: str | Sequence[str] = (),
    by: Sequence[str] | None = None,
    name: str = "count",
) -> DataFrame:
    """Number of inner-join pairs per category, without building the pairs.

    ``left`` and ``right`` are paired on equal, non-NULL ``on`` columns, the way
    an inner equi-join pairs them.  Both sides are reduced, combining map-side, to
    one row per (key, category) with its row count; matching counts are multiplied
    and summed in the same stage as the join.
    The result has one row per value of ``by`` (default: all group columns)
    with the number of pairs, as a bigint.
    """
    on = _names(on)
    lg, rg = _names(left_groups), _names(right_groups)
    by = list(by) if by is not None else lg + rg
    pairs = side_counts(left, on, lg, "_l").join(side_counts(right, on, rg, "_r"), on, "inner")
    return pairs.groupBy(*by).agg(F.sum(F.col("_l") * F.col("_r")).cast("bigint").alias(name))


def _whole(on: Sequence[str]) -> Column:
    return reduce(Column.__and__, (F.col(k).isNotNull() for k in on))


def _present(other: DataFrame, on: Sequence[str]) -> DataFrame:
    """The distinct whole keys of ``other``, dealt again so that the other side's hot keys can be split.

    These keys are hashed, since a merge would sort the other side's rows, with all their columns,
    and write them to disk where they don't fit in memory.
    """
    return redealt(other.select(*on).where(_whole(on)).distinct(), on[0]).hint("shuffle_hash")


def with_match(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other``; a key with a NULL part never does."""
    on = _names(on)
    return df.where(_whole(on)).join(_present(other, on), on, "left_semi").select(*df.columns)


def without_match(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key doesn't occur in ``other``; those with a NULL part stay out of the join."""
    on = _names(on)
    kept = df.where(_whole(on)).join(_present(other, on), on, "left_anti").select(*df.columns)
    return kept.union(df.where(~_whole(on)))


def mark_matches(df: DataFrame, other: DataFrame, on: str | Sequence[str], name: str) -> DataFrame:
    """``df`` with a column ``name``: whether the row's key occurs in ``other``, never so with a NULL part.

    Cheaper than ``with_match`` and ``without_match`` where both kinds of rows are wanted.
    """
    on = _names(on)
    found = df.where(_whole(on)).join(_present(other, on).withColumn(name, F.lit(True)), on, "left")
    marked = found.select(*df.columns, F.coalesce(name, F.lit(False)).alias(name))
    return marked.union(df.where(~_whole(on)).withColumn(name, F.lit(False)))


def keep_top_members(df: DataFrame, top: DataFrame, column: str, top_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` value is one of the values in ``top``.

    ``top`` must be the output of a limit (a top-k list), so its size is bounded
    by k and broadcasting it is safe whatever the size of the data.  A NULL in
    the list takes its place but matches nothing.
    """
    top_column = top_column or column
    members = F.broadcast(top.select(F.col(top_column).alias("_member")))
    return df.join(members, F.col(column) == F.col("_member"), "left_semi")


def keys_in_all(key: str | Sequence[str], frames: Sequence[DataFrame]) -> DataFrame:
    """Distinct key tuples present in every frame (NULL keys never match)."""
    key = _names(key)
    result = frames[0].select(*key).where(F.col(key[0]).isNotNull()).distinct()
    for other in frames[1:]:
        result = result.join(other.select(*key).distinct(), key, "left_semi")
    return result
