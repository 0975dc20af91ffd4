"""Packing tokenised documents into sequences of fixed length, by patterns fitted to the length histogram.

Texts are tokenised and only documents longer than a sequence are cut.  The
lengths of all pieces are counted; that histogram is all the planner sees, so
planning costs the same for a thousand documents and for a trillion.

The planner enumerates patterns of two or three pieces that fill a sequence
exactly and fits how often to repeat each by non-negative least squares on the
histogram, where long pieces weigh more because they are the hardest to place.
The repeats are rounded so that their running total stays true, and
what the patterns leave over is packed best fit: each new sequence takes the
longest piece left, then again and again the longest that still fits.

The plan assigns the i-th piece of each length to a place.  Pieces are numbered
within their length by counts per input partition, without sorting the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm.tables import read, slices
from crashlens.storage import stored

#: Numbers, letters and white space among the characters of settled texts.
NUMBER, LETTER, SPACE = "0-9²³¹¼½¾", r"[^\W\d_²³¹¼½¾]", r"\t-\r \x85\xa0"
#: How byte-level BPE vocabularies cut text before merging.
PIECES = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?[{NUMBER}]+| ?(?:[^\w{SPACE}]|_)+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Texts with characters outside these blocks, whose classes differ between Unicode versions, are encoded whole.
UNSETTLED = re.compile("[^\x00-\u024f\u2010-\u2027\u20ac]")
MAX_CACHED_PIECES = 500_000


class _Encoder:
    """Token ids of texts; encodes each distinct word once while the cache has room."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The little-endian 32-bit ids of each text."""
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        cut = [None if UNSETTLED.search(t) or any(s in t for s in special) else PIECES.findall(t) for t in texts]
        if len(self._known) > MAX_CACHED_PIECES:
            self._known.clear()
        new = list(set().union(*(c for c in cut if c)) - self._known.keys())
        self._known.update(zip(new, self._encode(new)))
        for text, pieces in zip(texts, cut):
            yield self._encode([text])[0] if pieces is None else b"".join(map(self._known.__getitem__, pieces))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> _Encoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return _Encoder(tokenizer_json)


def token_pieces(
    docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens, numbered within its partition and length."""
    with open(tokenizer_file, encoding="utf-8") as source:
        vocabulary = docs.sparkSession.sparkContext.broadcast(source.read())
    end = np.array([end_id], "<u4").tobytes()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, seen = _encoder(vocabulary.value), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, 1, 4 << 20):
            rows = []
            for row, ids in enumerate(encoder.encode([t.as_py() or "" for t in batch.column(1)])):
                ids += end
                total = len(ids) // 4
                first = total % capacity or capacity
                for piece, stop in enumerate(range(first, total + 1, capacity)):
                    start = max(0, stop - capacity)
                    length = stop - start
                    rows.append((row, piece, start, length, crc32(ids[4 * start : 4 * stop]), seen[length]))
                    seen[length] += 1
            row, piece, start, length, crc, nth = (np.array(c, np.int64) for c in (zip(*rows) if rows else [[]] * 6))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc, nth)), pa.array(np.full(len(row), part))],
                ["id", "piece", "start", "length", "ids_crc32", "nth", "part"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, f"id {kind}, piece int, start long, length long, ids_crc32 long, nth long, part long")


def full_patterns(capacity: int, most: int = 400_000) -> np.ndarray:
    """Triples of lengths that add up to ``capacity``; a first length of 0 stands for a pair.

    Beyond about ``most`` triples the shortest length moves in larger steps.
    """
    step = max(1, capacity**2 // (12 * most))
    shortest = np.arange(0, capacity // 3 + 1, step)
    middle = [np.arange(max(a, 1), (capacity - a) // 2 + 1) for a in shortest]
    a, b = np.repeat(shortest, [len(m) for m in middle]), np.concatenate(middle)
    return np.stack([a, b, capacity - a - b], axis=1)


def fit_repeats(histogram: np.ndarray, patterns: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative least squares: repeats of the patterns whose lengths add up to ``histogram``.

    An error counts by the square of its length.  Projected gradient steps with
    momentum; each pattern's step is scaled by how many patterns share its lengths.
    """
    size = len(histogram)
    weight = (np.arange(size) / size) ** 2
    apply = lambda x: sum(np.bincount(column, x, size) for column in patterns.T)
    shared = weight * apply(np.ones(len(patterns)))
    scale = 1 / (3 * np.max(shared[patterns], axis=1))
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(rounds):
        rest = weight * (histogram - apply(y))
        after = np.maximum(0, y + scale * rest[patterns].sum(axis=1))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        x, y, momentum = after, after + (momentum - 1) / following * (after - x), following
    return x


Plan = list[tuple[list[int], int]]


def _rounded(repeats: np.ndarray, patterns: np.ndarray, left: np.ndarray) -> Plan:
    """Sequences filled by whole repeats of the patterns; takes their pieces out of ``left``."""
    plan = []
    whole = np.diff(np.floor(np.cumsum(repeats) + 1e-6), prepend=0).astype(np.int64)
    for i in np.flatnonzero(whole):
        lengths = [n for n in patterns[i].tolist() if n]
        times = min(int(whole[i]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if times:
            plan.append((lengths, times))
            for n in lengths:
                left[n] -= times
    return plan


def _best_fit(left: np.ndarray) -> Plan:
    """Sequences for all pieces in ``left``, each filled with the longest piece that fits, again and again."""
    plan, capacity = [], len(left) - 1
    while left.any():
        free, lengths, rest = capacity, [], left.copy()
        while len(fits := np.flatnonzero(rest[: free + 1])):
            lengths.append(int(fits[-1]))
            rest[lengths[-1]] -= 1
            free -= lengths[-1]
        used = left - rest
        repeats = int(np.min(left[used > 0] // used[used > 0]))
        plan.append((lengths, repeats))
        left = left - repeats * used
    return plan


def plan_sequences(histogram: np.ndarray) -> Plan:
    """(lengths, repeats) of sequences that hold every piece; ``histogram[n]`` counts the pieces of length n.

    All or half of the fitted repeats are kept, whichever leaves pieces that pack better.
    """
    left = histogram.astype(np.int64)
    full = [([len(left) - 1], int(left[-1]))] if left[-1] else []
    left[-1] = 0
    patterns = full_patterns(len(left) - 1)
    patterns = patterns[np.all((left[patterns] > 0) | (patterns == 0), axis=1)]
    repeats = fit_repeats(left, patterns) if len(patterns) else np.zeros(0)
    plans = []
    for share in (1, 0.5):
        rest = left.copy()
        fitted = _rounded(share * repeats, patterns, rest)
        plans.append(fitted + _best_fit(rest))
    return full + min(plans, key=lambda plan: sum(times for _, times in plan))


def _places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first piece number, sequence of that piece, offset), sorted; later pieces follow one by one."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, repeats in plan:
        offset = 0
        for n in lengths:
            rows.append((n, taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + repeats
            offset += n
        sequence += repeats
    table = np.array(rows, np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Place of every token of ``docs`` in sequences of at most ``capacity`` tokens.

    A document is its tokens followed by ``end_id``; a null or empty text is that
    one token.  Documents longer than a sequence are cut into full ones, the first
    piece taking the remainder.  Returns one row per piece: ``id_col``, piece,
    start (tokens of the document before it), length, ids_crc32, sequence_id and
    offset.  Repeated rows are packed as often as they occur.  An empty table
    gives an empty result.  ``tokenizer_file`` defaults to ``byte_bpe_50k.json``
    in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(token_pieces(docs, id_col, text_col, tokenizer_file, capacity, end_id), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[r.length] = r.n
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram)))
    before = counts.select(
        F.col("part").alias("of_part"),
        F.col("length").alias("of_length"),
        (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"),
    )
    numbered = pieces.join(before, (F.col("part") == F.col("of_part")) & (F.col("length") == F.col("of_length")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        width = int(table[:, 1].max(initial=0)) + 1
        keys = table[:, 0] * width + table[:, 1]
        for batch in batches:
            length, nth = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = np.searchsorted(keys, length * width + np.minimum(nth, width - 1), "right") - 1
            sequence = table[at, 2] + nth - table[at, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(table[at, 3])],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    numbered = numbered.select("id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("nth"))
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(place, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read(spark, data_dir, "documents"))
