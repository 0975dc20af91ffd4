"""Clusters against a plain k-means that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from crashlens.llm.centroids import Centroids, cluster, unbounded


def plain_clusters(rows: list, k: int, rounds: int, size: int, scale: int) -> list[tuple]:
    kept = []
    for i, vector in rows:
        if vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((i, [math.floor(scale * x) for x in vector]))
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def assign() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = sum(d for d, _ in found)
    return sorted((i, n, d, sum(e for e, m in found if m == n), inertia, tuple(centroids[n])) for (i, _), (d, n) in zip(kept, found))


def start_order():
    return F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)


def clusters(vectors, **options) -> list[tuple]:
    return sorted((*r[:5], tuple(r[5])) for r in cluster(vectors, start_order(), **options).collect())


def test_clusters_match_all_distances(spark):
    rng = random.Random(11)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in centres[i % 9]]) for i in range(700)]
    # Rows made up for the test: repeated rows, ties, and vectors that don't count.
    rows += rows[:5] + [(1000 + i, [0.5] * 6) for i in range(8)]
    rows += [(2000, None), (2001, [0.1] * 5), (2002, [0.1] * 5 + [None]), (2003, [0.1] * 5 + [math.inf]), (2004, [math.nan] * 6), (2005, [])]
    vectors = spark.createDataFrame([(i, v, "x", 3) for i, v in rows], "vec_id long, embedding array<float>, cluster string, n int")
    exact = [(r.vec_id, r.embedding) for r in vectors.collect()]
    for k, rounds in ((9, 3), (1, 2), (30, 1), (4, 0)):
        assert clusters(vectors.repartition(5), k=k, rounds=rounds, size=6, scale=64) == plain_clusters(exact, k, rounds, 6, 64)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(3, [0.5, 1.0]), (3, [0.5, 1.0]), (4, [9.0, 9.0])], "vec_id int, embedding array<double>")
    assert clusters(few, size=2) == plain_clusters([(3, [0.5, 1.0]), (3, [0.5, 1.0]), (4, [9.0, 9.0])], 16, 3, 2, 64)
    assert cluster(few.limit(0), start_order(), size=2).collect() == []
    nameless = spark.createDataFrame([(None, [0.5, 1.0]), (4, [9.0, 9.0])], "vec_id int, embedding array<double>")
    assert [r.vec_id for r in cluster(nameless, start_order(), size=2, k=1).collect()].count(None) == 1


def test_bounds_hold_while_centroids_move():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-40, 40, (2000, 8))
    now = Centroids(vectors[:20])
    bounds = now.assign(vectors, unbounded(len(vectors), 20))
    for _ in range(6):
        before, now = now, Centroids(now.places + rng.integers(-2, 3, now.places.shape))
        bounds = now.assign(vectors, now.moved_from(before, bounds))
        distances = ((vectors[:, None, :] - now.places[None]) ** 2).sum(axis=2)
        assert (bounds.nearest == distances.argmin(axis=1)).all()
        others = np.sort(distances, axis=1)[:, 1]
        assert (bounds.upper**2 >= distances.min(axis=1) * (1 - 1e-6)).all()
        assert (np.maximum(bounds.lower, 0) ** 2 <= others * (1 + 1e-6)).all()
