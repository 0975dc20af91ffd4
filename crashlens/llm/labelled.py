"""Labelled rows for fitting text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int) -> Column:
    """Whether a row belongs to the fold kept for testing; rows without an id don't."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def training_rows(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, folds: int, most: int
) -> DataFrame:
    """(text, label) of up to ``most`` labelled rows outside the test fold, chosen by a hash of their id.

    Rows labelled neither 0 nor 1 and rows without an id are left out.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col, folds))
    chosen = (
        usable.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(most)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("text", "label")
