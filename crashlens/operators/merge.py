"""Latest-wins merge of corrected records into a base table.

The winner per key is found with a ``max`` over a struct whose leading fields
are the ordering columns.  ``max`` is partially aggregated on the map side, so a
key with millions of corrections sends one row per task through the shuffle
instead of all of them, and no window sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import without_match


def latest_per_key(records: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the record that is greatest in ``order`` (then in its values).

    Records with a NULL key part are ignored.
    """
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(v) for v in values])
    best = records.where(cond).groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*key, *[F.col("_best")[v].alias(v) for v in values if v not in key])


def upsert(base: DataFrame, winners: DataFrame, key: Sequence[str]) -> DataFrame:
    """Base rows whose key has no winner, unchanged, plus the winners.

    Base rows with a NULL key part never match a winner and are kept as they
    are, repeated rows included.
    """
    return without_match(base, winners, key).union(winners.select(*base.columns))
