"""Exact k-means clustering of vectors of small integers, with few distance calculations.

Vectors are scaled to integers once, so distances and means are exact and a run
gives the same clusters on any cluster.  Between rounds each vector keeps its two
nearest centroids, an upper bound of its distance to the nearest and a lower bound
of its distance to every other.  While the bounds tell the two apart, no distance is
calculated.  Otherwise the search starts from the closer of the two and visits that
centroid's neighbours by rising distance.  It ends where the triangle inequality
rules out a new second-nearest, a ball that shrinks with every closer centroid
found.  Bounds are floating-point numbers with a margin; the centroids inside the ball are
compared by integer distance, ties going to the smaller number.

A round is one pass: each task writes its vectors with their new bounds and, beside
them, the sums of its vectors by centroid.  Only these sums reach the driver, added
up by Spark to one row per centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read
from crashlens.storage import StoredTable

#: Scaled components beyond this could overflow the sum of 64 squared differences.
LARGEST = 1 << 27
#: Relative margin that covers the rounding of bounds.
MARGIN = 1e-9


class Bounds(NamedTuple):
    """What each vector remembers: its two nearest centroids, and how near and how far the others may be."""

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


def unbounded(n: int, k: int) -> Bounds:
    """Bounds that rule nothing out, for vectors that no round has seen."""
    return Bounds(np.zeros(n, np.int32), np.full(n, min(1, k - 1), np.int32), np.full(n, np.inf), np.zeros(n))


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """Centroids with their neighbours in order of distance."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.int64)
        apart = self.places[:, None, :] - self.places[None, :, :]
        self.between = np.sqrt((apart * apart).sum(axis=2).astype(float))
        self.neighbours = np.argsort(self.between, axis=1, kind="stable")
        others = self.between + np.where(np.eye(len(places), dtype=bool), np.inf, 0)
        self.clearance = others.min(axis=1) / 2

    def assign(self, vectors: np.ndarray, bounds: Bounds) -> Bounds:
        """The nearest centroid of each vector; bounds are tightened for the vectors that had to search."""
        nearest, second, upper, lower = (b.copy() for b in bounds)
        safe = np.maximum(lower, self.clearance[nearest])
        open_ = np.flatnonzero(upper * (1 + MARGIN) >= safe * (1 - MARGIN))
        # The true distance often settles what the bound left open.
        upper[open_] = np.sqrt(_squared(vectors[open_], self.places[nearest[open_]]))
        open_ = open_[upper[open_] * (1 + MARGIN) >= safe[open_] * (1 - MARGIN)]
        found = self._search(vectors[open_], nearest[open_], second[open_])
        nearest[open_], second[open_], upper[open_], lower[open_] = found
        return Bounds(nearest, second, upper, lower)

    def _search(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> Bounds:
        """Exact nearest and second-nearest centroids, sought outwards from the closer of ``first`` and ``second``."""
        near, far = _squared(vectors, self.places[first]), _squared(vectors, self.places[second])
        swap = (far < near) | ((far == near) & (second < first))
        start, other = np.where(swap, second, first), np.where(swap, first, second)
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        best, next_ = start.copy(), other.copy()
        if len(self.places) == 1:
            return Bounds(best, next_, np.sqrt(near), np.full(len(best), np.inf))
        reach = np.sqrt(near)
        for centre in np.unique(start):
            rows = np.flatnonzero(start == centre)
            for c in self.neighbours[centre]:
                ball = reach[rows] + np.sqrt(far[rows])
                rows = rows[self.between[centre, c] <= ball * (1 + MARGIN)]
                if not len(rows):
                    break
                fresh = rows[other[rows] != c] if c != centre else rows[:0]
                d = _squared(vectors[fresh], self.places[c])
                closer = (d < near[fresh]) | ((d == near[fresh]) & (c < best[fresh]))
                won, placed = fresh[closer], fresh[~closer & (d < far[fresh])]
                next_[won], far[won] = best[won], near[won]
                best[won], near[won] = c, d[closer]
                next_[placed], far[placed] = c, d[~closer & (d < far[fresh])]
        return Bounds(best, next_, np.sqrt(near), np.sqrt(far))

    def moved_from(self, before: Centroids, bounds: Bounds) -> Bounds:
        """Bounds that hold after the centroids moved from ``before`` to here."""
        moves = np.sqrt(_squared(self.places, before.places))
        farthest = np.full(len(moves), max(moves, default=0.0))
        if len(moves) > 1:
            farthest[np.argmax(moves)] = np.sort(moves)[-2]
        upper = bounds.upper + moves[bounds.nearest]
        return bounds._replace(upper=upper * (1 + MARGIN), lower=(bounds.lower - farthest[bounds.nearest]) * (1 - MARGIN))


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """(id, vector): components times ``scale``, rounded down; vectors of another size or with a null or non-finite part go."""
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    small = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    kept = vectors.where((F.size(vector_col) == size) & finite).select(F.col(id_col).alias("id"), whole.alias("vector"))
    checked = F.when(small, F.col("vector")).otherwise(F.raise_error(F.lit(f"a scaled component lies beyond {LARGEST}")))
    return kept.select("id", checked.cast("array<int>").alias("vector"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _round(rows: DataFrame, size: int, now: Centroids, before: Centroids | None) -> StoredTable:
    """One pass over (id, vector, bounds): the same rows assigned anew, and each task's sums by centroid.

    Rows with ``sums`` hold a centroid, its number of vectors, their summed
    squared distances and their summed components.
    """
    k = len(now.places)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, spread, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            vectors = _matrix(batch.column(1), size)
            if before is None:
                bounds = unbounded(len(vectors), k)
            else:
                bounds = now.moved_from(before, Bounds(*(c.to_numpy(zero_copy_only=False) for c in batch.columns[2:])))
            bounds = now.assign(vectors, bounds)
            distance = _squared(vectors, now.places[bounds.nearest])
            numbers += np.bincount(bounds.nearest, minlength=k)
            np.add.at(spread, bounds.nearest, distance)
            np.add.at(sums, bounds.nearest, vectors)
            none = pa.nulls(len(vectors), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *map(pa.array, bounds), pa.array(distance), none, pa.nulls(len(vectors), pa.list_(pa.int64()))],
                names,
            )
        used = np.flatnonzero(numbers)
        if len(used):
            empty = [pa.nulls(len(used), t) for t in (id_type, pa.list_(pa.int32()), pa.int32(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [
                    *empty[:2], pa.array(used.astype(np.int32)), *empty[2:], pa.array(spread[used]), pa.array(numbers[used]),
                    pa.array(list(sums[used]), pa.list_(pa.int64())),
                ],
                names,
            )

    names = ["id", "vector", "nearest", "second", "upper", "lower", "distance", "n", "sums"]
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, vector array<int>, nearest int, second int, upper double, lower double, distance long, n long, sums array<long>"
    return StoredTable(rows.mapInArrow(scan, schema), "assigned-vectors")


def _totals(found: DataFrame, size: int) -> dict[int, tuple[int, int, list[int]]]:
    """Number of vectors, summed squared distance and summed components of each centroid in use."""
    parts = [F.sum(F.col("sums")[i]) for i in range(size)]
    rows = found.where("sums is not null").groupBy("nearest").agg(F.sum("n"), F.sum("distance"), F.array(*parts))
    return {centroid: (n, spread, sums) for centroid, n, spread, sums in rows.collect()}


def cluster(
    vectors: DataFrame,
    start_order: Column,
    k: int = 16,
    rounds: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = 64,
    scale: int = 64,
) -> DataFrame:
    """Clusters of the vectors of exactly ``size`` finite components, each scaled to floor(scale * x).

    The ``k`` vectors that come first by ``start_order`` (an expression over column
    ``id``; equal ones by their components) are the first centroids, so fewer vectors than
    ``k`` give fewer centroids.  Each of ``rounds`` rounds assigns all vectors to the
    nearest centroid and moves every centroid in use to the componentwise mean,
    rounded down; then vectors are assigned once more.

    Returns id_col, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid (its components).
    Repeated rows count and are returned as often as they occur, rows without an id too.
    An empty table gives an empty result.  Scaled components beyond 2^27 raise an
    error, as their squared distances could exceed 64 bits.
    """
    spark = vectors.sparkSession
    rows = scaled_vectors(vectors, id_col, vector_col, size, scale)
    first = rows.orderBy(start_order.asc_nulls_last(), "vector").limit(k).collect()
    kind = vectors.schema[id_col].dataType.simpleString()
    columns = f"{id_col} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return spark.createDataFrame([], columns)
    now, before = Centroids(np.array([r.vector for r in first])), None
    found = _round(rows, size, now, before)
    for _ in range(rounds):
        places = now.places.copy()
        for centroid, (n, _, sums) in _totals(found.df, size).items():
            places[centroid] = [s // n for s in sums]
        now, before = Centroids(places), now
        previous = found
        bounded = previous.df.where("sums is null").select("id", "vector", "nearest", "second", "upper", "lower")
        found = _round(bounded, size, now, before)
        previous.drop()
    totals = _totals(found.df, size)
    inertia = sum(spread for _, spread, _ in totals.values())
    facts = [(c, spread, inertia, now.places[c].tolist()) for c, (_, spread, _) in totals.items()]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    assigned = found.df.where("sums is null").select(F.col("id").alias(id_col), F.col("nearest").alias("cluster"), "distance")
    return assigned.join(F.broadcast(clusters), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of all embeddings, started from the vectors whose hashed ids come first."""
    found = cluster(read(spark, data_dir, "embeddings"), F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256))
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    )
