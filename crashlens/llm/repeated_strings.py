"""Removing every byte of text that lies in a long string occurring elsewhere in the corpus.

A string of ``min_bytes`` bytes holds an anchor: its sixteen bytes with the
smallest hash.  Consecutive starts with the same anchor form one stretch of text,
and equal strings lie in stretches with equal anchors, so stretches are grouped by
anchor over the whole corpus and those whose anchor occurs once are settled.

A short notice in many documents gives its anchor to as many different stretches.
Where these are too large for one task, they are cut into narrower ones: starts at
about the same distance before the anchor, named by the bytes that all strings
from there have in common.  Equal strings still meet, and different ones part.

Each group of stretches gets a Burrows-Wheeler transform.  Its letters are eighths
of the sought length, named by a 64-bit hash and starting at every byte.  Common prefixes of neighbouring suffixes are derived from it breadth
first: the suffixes that differ in their first letter come first, and each step
backward through the transform finds those that differ one letter later.  The
expansion stops at ``min_bytes``; neighbours not told apart by then share a string
of that length.  Equal stretches are stored once with their number, so a passage
that a third of all documents share is one stretch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read, slices, utf8
from crashlens.storage import StoredTable, redealt, stored

#: Letters in a string of the sought length.
LETTERS = 8
ANCHOR = 16
#: Long texts are cut into overlapping parts of this many starts.
PART = 1 << 20
#: About as many bytes of stretches are compared at once, or one anchor's.
BATCH = 1 << 16
PLACE_BITS = np.uint64(24)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number."""
    return np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,)).copy()


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * np.uint64(0x9E3779B97F4A7C15) ^ right * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` (over 8) bytes from each position."""
    found, covered = _words(data), 8
    while covered < size:
        step = min(covered, size - covered)
        found = _mixed(found[:-step], found[step:])
        covered += step
    return found


def stretches(text: bytes, min_bytes: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, anchor hash) of the stretches of ``text``; together they hold every string of ``min_bytes`` bytes."""
    for begin in range(0, len(text) - min_bytes + 1, PART):
        data = np.frombuffer(text[begin : begin + PART + min_bytes - 1], np.uint8)
        hashes = _hashes(data, ANCHOR)
        places = np.arange(len(hashes), 0, -1, dtype=np.uint64)
        least = hashes >> PLACE_BITS << PLACE_BITS | places
        window, span = min_bytes - ANCHOR + 1, 1
        while 2 * span <= window:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < window:
            least = np.minimum(least[: span - window], least[window - span :])
        starts = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        anchors = len(hashes) - (least[starts] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        ends = np.append(starts[1:], len(least)) + min_bytes - 1
        yield from zip((starts + begin).tolist(), (ends + begin).tolist(), hashes[anchors].view(np.int64).tolist())


def _ranks(keys: np.ndarray, width: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each key of ``width`` bits among the distinct ones, and the positions in order of their keys."""
    bits = np.uint64(len(keys).bit_length())
    if width + int(bits) <= 64:
        # Sorting numbers is several times faster than finding their order, so each carries its position.
        packed = np.sort(keys << bits | np.arange(len(keys), dtype=np.uint64))
        order, ordered = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), packed >> bits
    else:
        order = np.argsort(keys)
        ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])[: len(keys)])
    return ranks, order


def repeated_starts(strings: list[bytes], min_bytes: int) -> list[np.ndarray]:
    """For each string, the starts of its substrings of ``min_bytes`` bytes that also start elsewhere in ``strings``."""
    size = min_bytes // LETTERS
    sizes = np.array([len(s) for s in strings])
    begins = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(b"\0".join(strings) + b"\0" * size, np.uint8)
    total = int(sizes.sum()) + len(strings)
    place = np.arange(total) - np.repeat(begins, sizes + 1)
    # Places too near the end of their string for a whole letter get a letter of their own.
    real = place <= np.repeat(sizes, sizes + 1) - size
    letter = np.empty(total, np.int64)
    letter[real] = _ranks(_hashes(data, size)[:total][real])[0]
    letter[~real] = total + np.arange(np.count_nonzero(~real))
    rank, span = letter, 1
    bits = (2 * total).bit_length()
    while span < LETTERS:
        following = np.append(rank[size * span :], np.zeros(min(size * span, total), np.int64))
        rank, suffixes = _ranks((rank << bits | following).astype(np.uint64), 2 * bits)
        span *= 2
    del rank, following
    # The transform: the letter before each suffix.  Sorted by it, entry t leads back to the suffix of rank t.
    led = np.flatnonzero(place[suffixes] >= size)
    before = letter[suffixes[led] - size]
    ordered = np.sort(before << 32 | np.arange(len(before)))
    current, before = led[ordered & 0xFFFFFFFF], ordered >> 32
    same = np.flatnonzero(before[1:] == before[:-1]) + 1
    apart = np.ones(total, np.int32)
    apart[same] = 0
    for _ in range(LETTERS - 1):
        interval = np.cumsum(apart)
        split = interval[current[same]] != interval[current[same - 1]]
        if not split.any():
            break
        apart[same[split]] = 1
        same = same[~split]
    found = np.zeros(total, bool)
    found[suffixes[same]] = found[suffixes[same - 1]] = True
    return [np.flatnonzero(found[b : b + n]) for b, n in zip(begins, sizes)]


def starts_by_anchor(strings: list[bytes], anchors: np.ndarray, min_bytes: int) -> list[np.ndarray]:
    """``repeated_starts`` of ``strings``, where only those with equal anchors can share any.

    The strings are taken in small batches of whole anchors, whose sorts stay in the processor's cache.
    """
    order = np.argsort(anchors, kind="stable")
    ends = np.cumsum([len(strings[i]) for i in order])
    last = np.flatnonzero(np.diff(anchors[order], append=~anchors[order[-1:]]))
    # Each batch ends with the last anchor that ends in the same BATCH bytes.
    last = last[np.diff(ends[last] // BATCH, append=-1) != 0]
    found: list[np.ndarray] = [np.empty(0, np.int64)] * len(strings)
    for batch in np.split(order, last[:-1] + 1):
        for i, starts in zip(batch.tolist(), repeated_starts([strings[i] for i in batch], min_bytes)):
            found[i] = starts
    return found


def _runs(starts: np.ndarray, min_bytes: int) -> list[dict[str, int]]:
    """The bytes covered by the strings at ``starts`` as maximal runs."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > min_bytes)
    first, last = starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]
    return [{"start": a, "end": b + min_bytes} for a, b in zip(first.tolist(), last.tolist())]


RUNS = "array<struct<start:long,end:long>>"
ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _all_stretches(texts: DataFrame, min_bytes: int) -> DataFrame:
    """(id, key, start, size, anchor, content) of every stretch; ``content`` is a hash of its bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2, 8 << 20):
            found = [
                (row, start, end - start, anchor, xxhash.xxh3_64_intdigest(text[start:end]) - (1 << 63))
                for row, text in enumerate(utf8(batch.column(2))) for start, end, anchor in stretches(text, min_bytes)
            ]
            columns = np.array(found, np.int64).reshape(-1, 5).T
            owner = batch.select([0, 1]).take(pa.array(columns[0]))
            yield pa.RecordBatch.from_arrays([*owner.columns, *map(pa.array, columns[1:])], ["id", "key", "start", "size", "anchor", "content"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"id {kind}, key long, start long, size long, anchor long, content long")


def narrower(stretch: bytes, anchor: int, min_bytes: int, width: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, new anchor hash) of the parts of ``stretch`` whose starts lie in the same ``width`` distances before its anchor."""
    hashes = _hashes(np.frombuffer(stretch[:min_bytes], np.uint8), ANCHOR) >> PLACE_BITS
    place, start = len(hashes) - 1 - int(np.argmin(hashes[::-1])), 0
    while start + min_bytes <= len(stretch):
        distance = (place - start) // width * width
        common = stretch[place - distance : place - distance - width + 1 + min_bytes]
        last = min(place - distance, len(stretch) - min_bytes)
        yield start, last + min_bytes, xxhash.xxh3_64_intdigest(common, (anchor + distance) % (1 << 64)) - (1 << 63)
        start = last + 1


def _all_narrower(pieces: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """The stretches in ``pieces`` (id, key, text, n) cut into narrower ones: id, key, start, size, anchor, content, n."""
    names = ["id", "key", "n", "start", "size", "anchor", "content"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2, 8 << 20):
            rows = [
                (row, start, end - start, anchor, xxhash.xxh3_64_intdigest(stretch[start:end]) - (1 << 63))
                for row, (of, stretch) in enumerate(zip(batch.column(0).to_pylist(), utf8(batch.column(2))))
                for start, end, anchor in narrower(stretch, of, min_bytes, width)
            ]
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            owner = batch.select([0, 1, 3]).take(pa.array(columns[0]))
            yield pa.RecordBatch.from_arrays([*owner.columns, *map(pa.array, columns[1:])], names)

    return pieces.select("id", "key", "text", "n").mapInArrow(scan, ", ".join(f"{name} long" for name in names))


def _shared_anchors(every: DataFrame) -> DataFrame:
    """(anchor, content, n, id, key, start, size, different): each distinct stretch whose anchor occurs again.

    ``id``, ``key`` and ``start`` tell where it lies first, ``n`` how often it occurs, and
    ``different`` how many distinct stretches its anchor has.
    """
    distinct = StoredTable(
        every.groupBy("anchor", "content")
        .agg(F.sum("n").alias("n"), F.min(F.struct("id", "key", "start", "size")).alias("at"))
        .select("anchor", "content", "n", "at.*"),
        "stretches",
    )
    anchors = distinct.df.groupBy("anchor").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("different"))
    repeated = redealt(anchors.where("all > 1").select("anchor", "different"), "anchor")
    shared = stored(distinct.df.join(repeated, "anchor"), "stretches")
    distinct.drop()
    return shared


def _cut_out(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """(anchor, content, n, bytes) of the ``chosen`` stretches, cut from their texts (id, key, text)."""
    wanted = chosen.groupBy(F.col("id").alias("of_id"), F.col("key").alias("of_key")).agg(
        F.collect_list(F.struct("start", "size", "anchor", "content", "n")).alias("wanted")
    )
    found = texts.join(wanted, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("key") == F.col("of_key"))).select("text", "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, 8 << 20):
            rows = [
                (w["anchor"], w["content"], w["n"], text[w["start"] : w["start"] + w["size"]])
                for text, wanted in zip(utf8(batch.column(0)), batch.column(1).to_pylist()) for w in wanted
            ]
            columns = zip(*rows) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "content", "n", "bytes"])

    return found.mapInArrow(cut, "anchor long, content long, n long, bytes binary")


def _expand(pieces: DataFrame, groups: int, min_bytes: int) -> DataFrame:
    """(anchor, content, runs) of the stretches in ``pieces`` that share strings; stretches of one anchor are compared in one task."""

    def expand(key: tuple, table: pa.Table) -> pa.Table:
        strings = table["bytes"].to_pylist()
        starts = starts_by_anchor(strings, table["anchor"].to_numpy(), min_bytes)
        runs = [
            _runs(np.arange(len(s) - min_bytes + 1) if n > 1 else found, min_bytes)
            for s, n, found in zip(strings, table["n"].to_pylist(), starts)
        ]
        return table.select(["anchor", "content"]).append_column("runs", pa.array(runs, ARROW_RUNS)).filter(pa.array([bool(r) for r in runs], pa.bool_()))

    group = F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group")
    return stored(pieces.groupBy(group).applyInArrow(expand, f"anchor long, content long, runs {RUNS}"), "shared-strings")


def _moved() -> Column:
    """The column ``runs`` counted from where the stretch's own text begins."""
    return F.transform("runs", lambda r: F.struct((r["start"] + F.col("start")).alias("start"), (r["end"] + F.col("start")).alias("end")))


def shared_runs(texts: DataFrame, chosen: DataFrame, min_bytes: int, group_bytes: int, widths: Sequence[int]) -> DataFrame:
    """(anchor, content, runs): where the ``chosen`` stretches of ``texts`` share strings with others.

    Stretches under an anchor with more than about ``group_bytes`` of them are cut into narrower ones,
    by each of ``widths`` in turn.  Each is cut once, however many texts hold it, and what its
    parts share is told to the stretch by their offsets.  Where all stretches of an anchor are
    copies of one, they share all of it and nothing is compared.
    """
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    copies = chosen.where("different = 1").select("anchor", "content", whole.alias("runs"))
    chosen = chosen.where("different > 1")
    size = F.sum("size").alias("bytes")
    groups = 1 + (chosen.agg(size).first()[0] or 0) // group_bytes
    large = stored(chosen.groupBy("anchor").agg(size).where(F.col("bytes") > group_bytes).select("anchor"), "large-anchors")
    if not widths or large.isEmpty():
        return copies.union(_expand(_cut_out(texts, chosen), groups, min_bytes))
    pieces = StoredTable(_cut_out(texts, chosen), "stretch-texts")
    found = _expand(pieces.df.join(large, "anchor", "left_anti"), groups, min_bytes)
    wide = pieces.df.join(large, "anchor", "left_semi").withColumnsRenamed({"anchor": "id", "content": "key", "bytes": "text"})
    parts = stored(_all_narrower(wide, min_bytes, widths[0]), "stretches")
    shared = shared_runs(wide, _shared_anchors(parts), min_bytes, group_bytes, widths[1:])
    pieces.drop()
    back = parts.join(shared, ["anchor", "content"]).groupBy(F.col("id").alias("anchor"), F.col("key").alias("content"))
    return copies.union(found).union(back.agg(F.flatten(F.collect_list(_moved())).alias("runs")))


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, min_bytes: int, group_bytes: int = 2 << 20) -> DataFrame:
    """(of_id, of_key, runs): the byte runs to remove from each text that has any.

    ``of_key`` is the text's xxhash64.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    every = stored(_all_stretches(texts, min_bytes), "stretches")
    chosen = _shared_anchors(every.withColumn("n", F.lit(1)))
    shared = shared_runs(texts, chosen, min_bytes, group_bytes, (max(2, min_bytes // 20), 1))
    return (
        every.join(shared, ["anchor", "content"])
        .groupBy(F.col("id").alias("of_id"), F.col("key").alias("of_key"))
        .agg(F.flatten(F.collect_list(_moved())).alias("runs"))
    )


def _merged(runs: list[dict[str, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for run in sorted(runs, key=lambda r: r["start"]):
        if merged and run["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], run["end"])
        else:
            merged.append(dict(run))
    return merged


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 400) -> DataFrame:
    """What stays of every text once all strings of ``min_bytes`` bytes that occur elsewhere are removed.

    Texts are UTF-8 bytes; a string also counts as repeated when it starts twice in
    one text, overlaps included, and nothing of it is kept.  Returns ``id_col``,
    n_bytes, removed (byte runs of the original) and kept (the bytes left).  Null
    texts are empty; repeated rows remove each other.  ``min_bytes`` is a multiple
    of 8, at least 64.
    """
    if min_bytes % LETTERS or min_bytes < 64:
        raise ValueError("min_bytes must be a multiple of 8 and at least 64")
    runs = repeated_spans(docs, id_col, text_col, min_bytes)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    found = texts.join(runs, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("key") == F.col("of_key")), "left").select("id", "text", "runs")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 16 << 20):
            sizes, removed, kept = [], [], []
            for text, marked in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
                removed.append(_merged(marked or []))
                edges = [0, *(e for r in removed[-1] for e in (r["start"], r["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, ARROW_RUNS), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return found.mapInArrow(remove, f"id {kind}, n_bytes long, removed {RUNS}, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur more than once in the corpus."""
    found = remove_repeated_strings(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
