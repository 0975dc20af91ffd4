"""Removing lines and sentences that other documents hold already.

The units of a text are its lines and the sentences in them.  A unit's digest is
that of its words, so case, punctuation and spacing don't matter.  Digests are
grouped over the whole corpus; the occurrence in the lowest-ranked document (by
id, then by place) stays and later ones are marked.  A marked line is removed
whatever its length.  Marked sentences of other lines are removed where they and
the marked units next to them hold at least ``min_words`` words, so that everyday
short sentences survive inside a line of its own and shared passages go, also where
a copy breaks its lines elsewhere or changes a word here and there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.tables import read, slices
from crashlens.llm.words import plain_words
from crashlens.storage import redealt, stored

LINE = re.compile(r"[^\n]+\n*")
SENTENCE = re.compile(r"[.!?]*[^.!?\n]+[.!?\n]*|[.!?]+\n*")

Sentence = tuple[int, int, list[bytes]]


def _lines(text: str) -> Iterator[tuple[int, list[Sentence]]]:
    """The unit number of each line and its sentences (start, end, words), which are numbered on from it."""
    number = 0
    for line in LINE.finditer(text):
        sentences = [(s.start(), s.end(), plain_words(s[0].encode())) for s in SENTENCE.finditer(text, line.start(), line.end())]
        yield number, sentences
        number += 1 + len(sentences)


def _units(text: str) -> Iterator[tuple[int, int]]:
    """Number and signed 64-bit digest of every unit with a word; the only sentence of a line counts as the line."""
    for number, sentences in _lines(text):
        worded = [(n, words) for n, (_, _, words) in enumerate(sentences, number + 1) if words]
        if worded:
            yield number, _digest([word for _, words in worded for word in words])
        if len(worded) > 1:
            yield from ((n, _digest(words)) for n, words in worded)


def _digest(words: list[bytes]) -> int:
    return int.from_bytes(xxhash.xxh64_digest(b" ".join(words)), "big", signed=True)


def _occurrences(texts: DataFrame) -> DataFrame:
    """(id, key, unit, digest) of every unit with a word."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2, 8 << 20):
            row, unit, digest = [], [], []
            for i, text in enumerate(batch.column(2)):
                for n, found in _units(text.as_py() or ""):
                    row.append(i)
                    unit.append(n)
                    digest.append(found)
            kept = batch.select([0, 1]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(unit, pa.int32()), pa.array(digest, pa.int64())], ["id", "key", "unit", "digest"]
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"id {kind}, key long, unit int, digest long")


def _marked(units: DataFrame) -> DataFrame:
    """(id, key, units): the numbers of each document's units that occur earlier."""
    place = F.struct(F.col("id").isNull().alias("without_id"), "id", "key", "unit")
    repeated = units.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1")
    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key")) & (F.col("unit") == F.col("first.unit"))
    marked = units.join(redealt(repeated.drop("n"), "digest"), "digest").where(~same)
    return marked.groupBy("id", "key").agg(F.collect_set("unit").alias("units"))


def _cut(text: str, marked: list[int], min_words: int) -> list[dict[str, int]]:
    """Character spans of the marked lines, and of the runs of marked units that hold ``min_words`` words or more."""
    marked, runs = set(marked), [[]]
    for number, sentences in _lines(text):
        whole = number in marked
        for n, (start, end, words) in enumerate(sentences, number + 1):
            if whole or n in marked or (runs[-1] and not words):
                runs[-1].append((start, end, len(words), whole))
            elif runs[-1]:
                runs.append([])
    spans: list[dict[str, int]] = []
    for run in runs:
        long = sum(words for _, _, words, _ in run) >= min_words
        for start, end, _, whole in run:
            if not (long or whole):
                continue
            if spans and spans[-1]["end"] == start:
                spans[-1]["end"] = end
            else:
                spans.append({"start": start, "end": end})
    return spans


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10) -> DataFrame:
    """``docs`` with repeated units cut from ``text_col`` and a column removed_spans.

    removed_spans holds start and end character of each cut in the original text;
    ``min_words`` bounds the cuts inside lines that are not repeated as a whole.
    Rows and other columns stay as they are; a column
    named removed_spans is replaced.  Null and empty texts have no units.
    Rows equal in id and text are one document and keep or lose the same units.
    Rows without an id rank behind all others; among each other, the one whose
    text hash is smallest ranks first.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("key"), F.col(text_col).cast("string").alias("text")
    )
    marked = _marked(stored(_occurrences(texts), "units"))
    base = docs.drop("removed_spans")
    rows = base.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("key"))
    marked = marked.select(F.col("id").alias("of_id"), F.col("key").alias("of_key"), "units")
    found = rows.join(marked, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("key") == F.col("of_key")), "left")
    names = [*base.columns, "removed_spans"]
    at, spans_at = names.index(text_col), len(base.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at, 16 << 20):
            texts, spans = batch.column(at).to_pylist(), []
            for i, marked in enumerate(batch.column(spans_at).to_pylist()):
                spans.append(_cut(texts[i], marked, min_words) if marked else [])
                for span in reversed(spans[-1]):
                    texts[i] = texts[i][: span["start"]] + texts[i][span["end"] :]
            columns = list(batch.columns)
            columns[at] = pa.array(texts, pa.string())
            columns[spans_at] = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(columns, names)

    spans = T.StructType().add("start", "long").add("end", "long")
    schema = T.StructType([*base.schema.fields, T.StructField("removed_spans", T.ArrayType(spans))])
    return found.select("row.*", "units").toDF(*(f"c{i}" for i in range(len(names)))).mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the passages removed that an earlier document, or an earlier place, holds already."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        "removed_spans",
        "text",
    )
