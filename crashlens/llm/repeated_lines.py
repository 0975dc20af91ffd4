"""Removing lines that many documents share, while documents come and go.

The index holds an exact table of references: for every line, the documents that have
it.  Lines in enough documents are repeated; they also stand in cuckoo filters, one
for each range of line hashes.  Texts are cleaned by asking the filters first, so the
exact table is only consulted for the few lines that they know.  Adding and removing
documents change the references and counts of their own lines alone, and as a cuckoo filter
can forget, a line leaves it once too few documents are left.  Removing what was added
restores the earlier state, and with it the lines that had been cut elsewhere.

References are kept by runs of 4096 document ids, so a line in a third of all
documents is no single row and no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.cuckoo import CuckooFilter
from crashlens.llm.tables import read, slices
from crashlens.operators.joins import with_match
from crashlens.storage import redealt, stored

WHITE_SPACE = " \t\n\v\f\r"
LINE = ["high", "low"]
RUN_BITS = 12
FILTER = "shard long, slots binary, spill array<long>"


def line_digests(text: str, min_characters: int) -> list[bytes | None]:
    """A 128-bit digest of each line, blind to case (A-Z) and outer white space; None for lines that are too short."""
    stripped = (line.strip(WHITE_SPACE) for line in text.split("\n"))
    return [xxhash.xxh3_128_digest(s.encode().lower()) if len(s) >= min_characters else None for s in stripped]


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)


def _shard(bits: int) -> Column:
    """The hash range of a line, one of 2^bits."""
    return F.shiftrightunsigned("high", 63 - bits).bitwiseAND((1 << bits) - 1) if bits else F.lit(0).cast("long")


class LineIndex:
    """The lines of a changing set of documents.

    A line counts as repeated when at least ``min_documents`` documents have it; shorter ones than
    ``min_characters`` never do.  ``lines_per_shard`` bounds what one task holds of the references while
    it asks a filter; the number of filters grows with the index.
    """

    def __init__(
        self, spark: SparkSession, min_documents: int = 3, min_characters: int = 20, lines_per_shard: int = 1 << 18,
        id_col: str = "doc_id", text_col: str = "text",
    ):
        self.min_documents, self.min_characters, self.lines_per_shard = min_documents, min_characters, lines_per_shard
        self.id_col, self.text_col = id_col, text_col
        self._references: list[DataFrame] = []
        self._counts: list[DataFrame] = []
        self._bits, self._filters = 0, spark.createDataFrame([], FILTER)

    def add(self, docs: DataFrame) -> None:
        """Count the lines of ``docs``.  A document that is there already only adds lines that it did not have."""
        self._change(docs, F.array_union)

    def remove(self, docs: DataFrame) -> None:
        """Forget the lines of ``docs``, given with the texts that they were added with."""
        self._change(docs, F.array_except)

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the lines that are repeated, which stay in the largest id that has them.

        text_col keeps the other lines, joined by line ends; n_lines (number of lines
        before) and dropped_lines (their numbers from 0) are added, replacing columns of
        these names.  Null and empty texts are one empty line; null texts stay null.
        Rows without an id stay as they are and count for nothing.  Rows with equal ids are one document.
        """
        asked = self._lines_of(docs).withColumn("shard", _shard(self._bits))
        likely = stored(asked.groupBy("shard").cogroup(self._filters.groupBy("shard")).applyInArrow(_known, asked.schema), "likely-lines")
        holders = with_match(_latest(self._references, [*LINE, "run"], "ids"), likely, LINE) if self._references else likely.limit(0)
        repeated = holders.groupBy(LINE).agg(F.sum(F.size("ids")).alias("n"), F.max(F.array_max("ids")).alias("last"))
        repeated = redealt(repeated.where(F.col("n") >= self.min_documents), "high")
        lost = likely.join(repeated, LINE).select(*LINE, "last", F.explode("ids").alias("of")).where("of <> last")
        lost = lost.groupBy("of").agg(F.collect_list(F.struct(*LINE)).alias("lost"))
        base = docs.drop("n_lines", "dropped_lines")
        rows = base.select(F.struct("*").alias("row"), F.col(self.id_col).alias("id"))
        return self._without(rows.join(lost, F.col("id") == F.col("of"), "left").select("row.*", "lost"), base.schema)

    def _lines_of(self, docs: DataFrame) -> DataFrame:
        """(high, low, run, ids): the documents of each run of ids that have a line."""
        min_characters = self.min_characters

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 1, 8 << 20):
                rows, digests = [], []
                for i, text in enumerate(batch.column(1)):
                    found = {d for d in line_digests(text.as_py() or "", min_characters) if d}
                    rows += [i] * len(found)
                    digests += found
                high, low = _halves(digests).T
                ids = batch.column(0).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(high), pa.array(low)], ["id", *LINE])

        texts = docs.where(F.col(self.id_col).isNotNull()).select(F.col(self.id_col).cast("long").alias("id"), F.col(self.text_col).cast("string"))
        run = F.shiftright("id", RUN_BITS).alias("run")
        return texts.mapInArrow(scan, "id long, high long, low long").groupBy(*LINE, run).agg(F.collect_set("id").alias("ids"))

    def _change(self, docs: DataFrame, merge) -> None:
        step = F.lit(len(self._references)).alias("step")
        named, none = self._lines_of(docs), F.lit([]).cast("array<long>")
        if self._references:
            held = _latest(self._references, [*LINE, "run"], "ids").withColumnRenamed("ids", "held")
            named = named.join(held, [*LINE, "run"], "left").withColumn("held", F.coalesce("held", none))
        else:
            named = named.withColumn("held", none)
        changed = stored(named.select(*LINE, "run", merge("held", "ids").alias("ids"), F.size("held").alias("before"), step), "line-references")
        self._references.append(changed)
        gained = changed.groupBy(LINE).agg(F.sum(F.size("ids") - F.col("before")).alias("gain"))
        if self._counts:
            gained = gained.join(_latest(self._counts, LINE, "n").withColumnRenamed("n", "was"), LINE, "left")
        else:
            gained = gained.withColumn("was", F.lit(0).cast("long"))
        was = F.coalesce("was", F.lit(0))
        self._counts.append(stored(gained.select(*LINE, (was + F.col("gain")).alias("n"), was.alias("was"), step), "line-counts"))
        self._update_filters()

    def _update_filters(self) -> None:
        """Tell the filters which lines became repeated or ceased to be; more lines than planned get more filters."""
        size = sum(r.count() for r in self._references)
        bits = max(self._bits, (size // self.lines_per_shard).bit_length())
        now, before = F.col("n") >= self.min_documents, F.col("was") >= self.min_documents
        if bits == self._bits:
            changes, filters = self._counts[-1].where(now != before).select(*LINE, now.alias("repeated")), self._filters
        else:
            changes = _latest(self._counts, LINE, "n").where(now).select(*LINE, F.lit(True).alias("repeated"))
            filters = self._filters.limit(0)
        changes = changes.withColumn("shard", _shard(bits))
        buckets = 1 << max(4, (self.lines_per_shard // self.min_documents).bit_length() - 1)
        updated = filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_updated(buckets), FILTER)
        self._bits, self._filters = bits, stored(updated, "line-filters")

    def _without(self, rows: DataFrame, schema: T.StructType) -> DataFrame:
        """``rows`` (columns of ``schema``, then the lines to drop) with cleaned texts."""
        names = [*schema.names, "n_lines", "dropped_lines"]
        at, lost_at = schema.names.index(self.text_col), len(schema.names)
        min_characters = self.min_characters

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, at, 16 << 20):
                texts, sizes, dropped = batch.column(at).to_pylist(), [], []
                for i, lost in enumerate(batch.column(lost_at).to_pylist()):
                    sizes.append((texts[i] or "").count("\n") + 1)
                    dropped.append([])
                    if lost:
                        gone = {(line["high"], line["low"]) for line in lost}
                        digests = line_digests(texts[i], min_characters)
                        dropped[i] = [n for n, d in enumerate(digests) if d and tuple(_halves([d])[0].tolist()) in gone]
                        out = set(dropped[i])
                        texts[i] = "\n".join(line for n, line in enumerate(texts[i].split("\n")) if n not in out)
                columns = [*batch.columns[:lost_at], pa.array(sizes, pa.int64()), pa.array(dropped, pa.list_(pa.int32()))]
                columns[at] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, names)

        result = T.StructType([*schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("dropped_lines", T.ArrayType(T.IntegerType()))])
        return rows.toDF(*(f"c{i}" for i in range(lost_at + 1))).mapInArrow(cut, result)


def _latest(steps: list[DataFrame], key: list[str], value: str) -> DataFrame:
    """The value that each key had last in a list of step tables."""
    if len(steps) == 1:
        return steps[0].select(*key, value)
    every = steps[0].select(*key, value, "step")
    for step in steps[1:]:
        every = every.union(step.select(*key, value, "step"))
    return every.groupBy(key).agg(F.max_by(value, "step").alias(value))


def _known(asked: pa.Table, filters: pa.Table) -> pa.Table:
    """The lines that the filter of their shard holds."""
    if not filters.num_rows:
        return asked.slice(0, 0)
    row = filters.to_pylist()[0]
    held = CuckooFilter(slots=row["slots"], spill=row["spill"]).holds(asked["low"].to_numpy())
    return asked.filter(pa.array(held))


def _updated(buckets: int):
    """How one shard's filter (none at first) takes up its changes."""

    def update(filters: pa.Table, changes: pa.Table) -> pa.Table:
        row = filters.to_pylist()[0] if filters.num_rows else {"slots": None, "spill": None}
        shard = (filters if filters.num_rows else changes)["shard"][0].as_py()
        keys, added = changes["low"].to_numpy(), changes["repeated"].to_numpy().astype(bool)
        held = CuckooFilter(buckets, row["slots"], row["spill"])
        held.remove(keys[~added])
        held.add(keys[added])
        return pa.table({"shard": [shard], "slots": pa.array([held.slots.tobytes()], pa.binary()), "spill": pa.array([held.spill], pa.list_(pa.int64()))})

    return update


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that three or more of them share, which stay in the last one."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    index = LineIndex(spark)
    index.add(docs)
    return index.clean(docs).select(
        "doc_id", "n_lines", F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"), "dropped_lines",
    )
