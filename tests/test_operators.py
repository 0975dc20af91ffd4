"""Operators against brute-force versions on random small frames with NULLs and repeats."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from crashlens.operators.joins import keep_top_members, keys_in_all, pair_counts
from crashlens.operators.ranking import rank_slice, top_k_by_count, top_per_group


def _frames(spark, seed):
    rng = random.Random(seed)
    keys = ["a", "b", "c", None]
    left = [(rng.choice(keys), rng.choice([1, 2, None]), rng.choice(["x", "y", None])) for _ in range(60)]
    right = [(rng.choice(keys), rng.choice([1, 2, None]), rng.choice(["p", "q", None])) for _ in range(50)]
    # A hot key holding most rows on both sides.
    left += [("hot", 1, "x")] * 40
    right += [("hot", 1, "p")] * 30 + [("hot", 1, "q")] * 5
    schema_l = "k string, n int, lg string"
    schema_r = "k string, n int, rg string"
    return left, right, spark.createDataFrame(left, schema_l), spark.createDataFrame(right, schema_r)


def test_pair_counts_equal_join_counts(spark):
    for seed in range(3):
        left, right, ldf, rdf = _frames(spark, seed)
        got = {(r.lg, r.rg): r["count"] for r in pair_counts(ldf, rdf, ["k", "n"], ["lg"], ["rg"]).collect()}
        expected = Counter()
        for lk, ln, lg in left:
            for rk, rn, rg in right:
                if lk is not None and ln is not None and lk == rk and ln == rn:
                    expected[(lg, rg)] += 1
        assert got == dict(expected)


def test_top_k_and_rank_slice_order(spark):
    rng = random.Random(2)
    values = [rng.choice(["m1", "m2", "m3", "m4", "m5", "m6", None]) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "make string")
    counts = Counter(values)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    assert [tuple(r) for r in top_k_by_count(df, "make", 4).collect()] == order[:4]
    sliced = rank_slice(df.groupBy("make").count(), "count", "make", 2, 4).orderBy("rn").collect()
    assert [(r.make, r.rn) for r in sliced] == [(m, i) for i, (m, _) in enumerate(order[1:4], start=2)]


def test_top_per_group_keeps_ties(spark):
    df = spark.createDataFrame(
        [("g1", "a", 3), ("g1", "b", 3), ("g1", "c", 1), ("g2", "a", 2), (None, "z", 5), (None, "y", 4)],
        "g string, v string, n long",
    )
    got = sorted((tuple(r) for r in top_per_group(df, "g", "n").collect()), key=str)
    assert got == sorted([("g1", "a", 3), ("g1", "b", 3), ("g2", "a", 2), (None, "z", 5)], key=str)


def test_keep_top_members_and_keys_in_all(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("c",)], "v string")
    top = spark.createDataFrame([(None,), ("a",)], "v string").limit(2)
    assert sorted(r.v for r in keep_top_members(df, top, "v").collect()) == ["a"]
    f1 = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "k string")
    f2 = spark.createDataFrame([("y",), ("z",), (None,)], "k string")
    f3 = spark.createDataFrame([("y",), ("x",)], "k string")
    assert [r.k for r in keys_in_all("k", [f1, f2, f3]).collect()] == ["y"]
    assert keys_in_all("k", [f1, f2.where(F.lit(False))]).count() == 0
