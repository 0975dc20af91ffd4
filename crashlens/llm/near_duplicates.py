"""Near duplicates by SimHash fingerprints that differ in few bits.

A text's fingerprint has a bit set where more than half of its shingle hashes
have it set.  Texts whose fingerprints differ in at most ``max_distance`` bits
are linked, and linked texts form groups.

Links are found by the generalised pigeonhole principle.  The 64 bits are put
into as many parts as bits may differ, correlated bits together; each part i
gets its own threshold t_i with sum(t_i) = max_distance - parts + 1, so two
fingerprints within the distance must agree up to t_i bits in at least one part.
Dynamic programming picks the thresholds with the fewest estimated candidates.
Fingerprints that meet no other under any part are settled there.  A part of 32 bits
stays selective up to about a hundred million texts; beyond that nearly every text
is a candidate and the cost, still in proportion to the texts, is that of verifying.

The candidates are then verified exactly without listing pairs: two words
within d bits have a pivot within ceil(d/2) of the one and floor(d/2) of the
other.  All fingerprints around a pivot hang on the smallest of them, so a
group of a million near copies costs a fixed number of rows per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read, utf8
from crashlens.operators.components import edge_components
from crashlens.storage import redealt, stored

BITS = 64
CHUNK = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """64-bit fingerprint of UTF-8 ``text``; 0 when it has no word.

    Words are runs without ASCII white space, A-Z in lower case; a text of fewer
    words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        size = min(CHUNK, total - start)
        digests = b"".join(map(xxhash.xxh64_digest, (next(shingles) for _ in range(size)), repeat(42)))
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(size, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fp) of every row; ``fp`` is the fingerprint as a signed 64-bit number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((simhash(t, shingle_words) for t in utf8(batch.column(1))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        scan, f"id {kind}, fp long"
    )


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, seen = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy().view(np.uint64)).astype(np.float32)
            both += bits.T @ bits
            seen += len(bits)
        cells = np.append(both.ravel(), seen).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    rows = prints.select("fp").mapInArrow(scan, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for r in rows:
        cells[r.cell] = r.n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def _bits(values: np.ndarray) -> np.ndarray:
    """Row i holds the bits of value i; column b is bit b counted from the lowest."""
    return (values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)


def group_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of even size; each group takes the bits most correlated with those it has."""
    p = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for i in range(parts):
        size = (BITS * (i + 1)) // parts - (BITS * i) // parts
        group = [max(free, key=lambda b: (related[b, sorted(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(total: int, ones: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds of the groups and their estimated cost.

    A group with threshold t costs one row for each value within t bits and for
    each candidate pair expected there; -1 leaves the group out.
    """
    best = {0: (0.0, [])}
    for bits in groups:
        p = ones[bits] / max(total, 1)
        differ = np.maximum(2 * p * (1 - p), 1e-6)
        within, chance = [], np.array([1.0])
        for d in differ:
            chance = np.append(chance * (1 - d), 0) + np.append(0, chance * d)
        within = np.cumsum(chance)
        step = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, distance + 1):
                values = sum(comb(len(bits), i) for i in range(t + 1))
                more = cost + total * values + (total**2 * within[t] / 2 if t >= 0 else 0)
                if spent + t + 1 not in step or more < step[spent + t + 1][0]:
                    step[spent + t + 1] = (more, [*chosen, t])
        best = step
    return best[distance + 1]


def _candidates(prints: DataFrame, distance: int) -> DataFrame:
    """Rows of ``prints`` (id, fp) that some other row may be within ``distance`` of; none that is gets lost."""
    total, both = _bit_statistics(prints)
    groups = group_bits(both, total, max(1, distance))
    _, thresholds = allocate(total, np.diag(both), groups, distance)
    keys = []
    for part, (bits, threshold) in enumerate(zip(groups, thresholds)):
        if threshold < 0:
            continue
        mask = sum(1 << b for b in bits)
        flips = [sum(1 << b for b in chosen) for n in range(threshold + 1) for chosen in combinations(bits, n)]
        keys.append(
            prints.select(
                "id",
                F.lit(part).alias("part"),
                F.explode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(F.lit(_signed(f))) for f in flips])).alias("value"),
            )
        )
    probes = keys[0]
    for more in keys[1:]:
        probes = probes.union(more)
    met = probes.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("part", F.expr("value + 0").alias("value"))
    ids = probes.join(met, ["part", "value"], "left_semi").select("id").distinct()
    return prints.join(ids, "id", "left_semi")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect exactly the rows connected by steps of ``distance`` bits or fewer."""
    near, far = distance // 2, (distance + 1) // 2
    flips = [(sum(1 << b for b in chosen), n <= near) for n in range(far + 1) for chosen in combinations(range(BITS), n)]
    around = F.array(*[
        F.struct(F.col("fp").bitwiseXOR(F.lit(_signed(f))).alias("pivot"), F.lit(close).alias("close")) for f, close in flips
    ])
    members = prints.select("id", F.inline(around))
    hubs = members.groupBy("pivot").agg(F.min(F.when(F.col("close"), F.col("id"))).alias("hub"), F.count(F.lit(1)).alias("n"))
    hubs = redealt(hubs.where("n > 1 and hub is not null").select("pivot", "hub"), "pivot")
    return members.join(hubs, "pivot").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Fingerprint and group of every row of ``docs``.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links of at most ``max_distance`` (0 to 4) bits.
    A null or wordless text has fingerprint zero and links like any other.
    Repeated rows are returned as often as they occur.  Ids of null never name a
    group: such a row gets the id of the rows it is linked with through an equal
    fingerprint, or null.  An empty table gives an empty result.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must lie between 0 and 4 bits")
    each = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    distinct = stored(each.groupBy("fp").agg(F.min("id").alias("id")).where("id is not null"), "simhash")
    edges = _links(_candidates(distinct, max_distance), max_distance)
    labels = edge_components(edges, "a", "b").withColumnRenamed("node", "id")
    groups = distinct.join(labels, "id", "left").select("fp", F.coalesce("component_id", "id").alias("component_id"))
    return each.join(groups, "fp", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest id.

    Rows that repeat an id count as one; rows without an id can't be told apart and all stay.
    """
    groups = near_duplicates(docs, id_col, text_col)
    first = stored(groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct(), "simhash")
    kept = docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read(spark, data_dir, "documents"))
