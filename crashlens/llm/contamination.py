"""Benchmark passages inside training texts, found in one pass with an Aho-Corasick automaton.

Texts and benchmark items are normalised to words: A-Z in lower case, everything
in ASCII that is neither a letter nor a digit separates.  Each run of
``window_words`` consecutive words of an item is one pattern (an item with fewer
words is one pattern as a whole).  All patterns form a single automaton, which
reads each normalised text once; hits are mapped back to word numbers and to
character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.tables import read, slices, utf8
from crashlens.llm.words import plain_words
from crashlens.storage import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """(window, item_ids): each pattern, its words joined by spaces, and the ids of the ``items`` (id, text) that hold it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):
            rows = []
            for item_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = plain_words(text)
                for i in range(max(1, len(words) - window_words + 1) if words else 0):
                    rows.append((b" ".join(words[i : i + window_words]), item_id))
            windows, ids = zip(*rows) if rows else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(ids, pa.string())], ["window", "item_id"])

    return items.mapInArrow(cut, "window binary, item_id string").groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def _shared_parts(
    benchmark: DataFrame, item_col: str, text_col: str, window_words: int, part_bytes: int
) -> Iterator[Broadcast]:
    """The benchmark's patterns, sent to every executor in parts of about ``part_bytes``; nearly always one."""
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    windows = stored(_windows(items, window_words), "benchmark-windows")
    size = windows.agg(F.sum(F.octet_length("window") + 8 * F.size("item_ids"))).first()[0] or 0
    parts = 1 + size // part_bytes
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(dict(zip(rows["window"].to_pylist(), rows["item_ids"].to_pylist())))


def _automaton(windows: dict[bytes, list[str]]) -> ahocorasick.Automaton | None:
    if not windows:
        return None
    found = ahocorasick.Automaton()
    for window, ids in windows.items():
        found.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, ids))
    found.make_automaton()
    return found


def _scan_text(text: str, automaton: ahocorasick.Automaton | None) -> dict:
    """Number of words, the ids found, and the hit runs as word numbers and character offsets."""
    words = plain_words(text.encode())
    nothing = {"n_words": len(words), "item_ids": [], "runs": []}
    if not words or automaton is None:
        return nothing
    hits = list(automaton.iter(f" {b' '.join(words).decode('latin-1')} "))
    if not hits:
        return nothing
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    edges = np.zeros(len(words) + 1, np.int64)
    last = np.searchsorted(ends, [end for end, _ in hits])
    sizes = np.array([n for _, (n, _) in hits])
    np.add.at(edges, last - sizes + 1, 1)
    np.add.at(edges, last + 1, -1)
    hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    firsts = hit[np.flatnonzero(np.diff(hit, prepend=-2) > 1)]
    lasts = hit[np.flatnonzero(np.diff(hit, append=len(words) + 1) > 1)]
    at = [m.span() for m in WORD.finditer(text)]
    runs = [{"first": a, "last": b, "start": at[a][0], "end": at[b][1]} for a, b in zip(firsts.tolist(), lasts.tolist())]
    return {"n_words": len(words), "item_ids": sorted(set().union(*{id(i): i for _, (_, i) in hits}.values())), "runs": runs}


def _joined(left: dict, right: dict) -> dict:
    """What two parts of the benchmark found in one text."""
    runs: list[dict[str, int]] = []
    for run in sorted(left["runs"] + right["runs"], key=lambda r: r["first"]):
        if runs and run["first"] <= runs[-1]["last"] + 1:
            runs[-1] = max(runs[-1], run, key=lambda r: r["last"]) | {k: runs[-1][k] for k in ("first", "start")}
        else:
            runs.append(run)
    return {"n_words": left["n_words"], "item_ids": sorted({*left["item_ids"], *right["item_ids"]}), "runs": runs}


RUN = [(name, pa.int64()) for name in ("first", "last", "start", "end")]
ARROW_FOUND = pa.struct([("n_words", pa.int64()), ("item_ids", pa.list_(pa.string())), ("runs", pa.list_(pa.struct(RUN)))])
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name, _ in RUN]))
FOUND = T.StructType().add("n_words", "long").add("item_ids", T.ArrayType(T.StringType())).add("runs", RUNS)


def _marked(docs: DataFrame, text_col: str, parts: Iterator[Broadcast]) -> DataFrame:
    """The rows of ``docs`` with their columns named c0, c1 ... and a column found, from one scan for each part."""
    width, at = len(docs.columns), docs.columns.index(text_col)
    rows = docs.toDF(*(f"c{i}" for i in range(width)))
    schema = T.StructType([*rows.schema.fields, T.StructField("found", FOUND)])

    def scan_for(windows: Broadcast):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(windows.value)
            for batch in slices(batches, at, 16 << 20):
                found = [_scan_text(t.as_py() or "", automaton) for t in batch.column(at)]
                if batch.num_columns > width:
                    found = list(map(_joined, batch.column(width).to_pylist(), found))
                yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(found, ARROW_FOUND)], schema.names)

        return scan

    for n, windows in enumerate(parts):
        # Written in between, so that no worker holds two automata at a time.
        rows = (stored(rows, "benchmark-hits") if n else rows).mapInArrow(scan_for(windows), schema)
    return rows


def _hit_words(found: Column) -> Column:
    return F.aggregate(found["runs"], F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 13,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Benchmark words in every row of ``docs``.

    Returns ``id_col``, n_words, n_hit (words inside a benchmark window), item_ids
    (distinct, sorted as strings) and spans (start and end character of each hit
    run in the original text).  Null and wordless texts have no words and no hits;
    repeated rows are judged one by one; items without an id mark words but are
    not listed; an empty benchmark marks nothing.  The patterns go to every
    executor.  Their size is measured first, and beyond ``part_bytes`` the texts are
    scanned for one part of the patterns after the other.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = _marked(texts, "text", _shared_parts(benchmark, item_col, item_text_col, window_words, part_bytes))
    return found.select(
        F.col("c0").alias(id_col),
        "found.n_words",
        _hit_words(F.col("found")).alias("n_hit"),
        "found.item_ids",
        F.transform("found.runs", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("spans"),
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether at least a twentieth of a text's words are benchmark words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window_words: int = 13, part_bytes: int = 8 << 20
) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    found = _marked(docs, text_col, _shared_parts(benchmark, "item_id", "text", window_words, part_bytes))
    clean = found.where(~is_contaminated(_hit_words(F.col("found")), F.col("found.n_words")))
    return clean.drop("found").toDF(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, in windows of 13 words."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "spans",
    )
