"""As-of join: each record beside the version of its key that held at its time.

Both sides are merged in time order and the latest version is carried forward, so no
record is compared with versions that don't apply.  The carrying works within one key
and one span of time; the version that holds when a span begins comes from a summary with one row
per key and span.  A key with a third of all records is spread over its spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    records: DataFrame, versions: DataFrame, on: Sequence[str], at: str, since: str, span_seconds: int = 86400
) -> DataFrame:
    """``records`` with a column version: the row of ``versions`` with equal ``on`` that began last, at ``at`` or before.

    ``since`` is the time at which a version began.  ``version`` is NULL where none had begun, or
    where a part of the key or ``at`` is NULL.  At most one version of a key may
    begin at the same time, versions without a time are ignored, and repeated
    records stay.
    """
    on = list(on)
    version = F.struct(since, *[c for c in versions.columns if c != since]).alias("_version")
    record = F.struct(*records.columns).alias("_record")
    kind = {"_version": versions.select(version).schema["_version"].dataType, "_record": records.select(record).schema["_record"].dataType}
    none = {name: F.lit(None).cast(t).alias(name) for name, t in kind.items()}

    keys = [F.col(k).alias(f"_k{i}") for i, k in enumerate(on)]
    key = [f"_k{i}" for i in range(len(on))]
    known = versions.where(F.col(since).isNotNull()).select(*keys, F.col(since).alias("_at"), version, none["_record"])
    asked = records.select(*keys, F.col(at).alias("_at"), none["_version"], record)
    span = F.floor(F.unix_seconds("_at") / span_seconds).alias("_span")
    events = known.union(asked).select("*", span)

    # What each span begins with: the last version of the spans before it.
    ended = events.groupBy(*key, "_span").agg(F.max("_version").alias("_version"))
    before = Window.partitionBy(*key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    begun = ended.select(*key, F.lit(None).cast("timestamp").alias("_at"), F.last("_version", True).over(before).alias("_version"), none["_record"], "_span")

    # A span's first version has no time and so comes first; a version precedes the records of its own moment.
    order = [F.col("_at").asc_nulls_first(), F.col("_record").isNotNull()]
    carried = Window.partitionBy(*key, "_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = events.union(begun.where("_version is not null")).withColumn("_version", F.last("_version", True).over(carried))
    whole = F.lit(True)
    for k in [*key, "_at"]:
        whole = whole & F.col(k).isNotNull()
    return merged.where("_record is not null").select("_record.*", F.when(whole, F.col("_version")).alias("version"))
