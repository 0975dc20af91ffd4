"""Connected components against a union-find over random small graphs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.plans.vehicles import vin_linked_crash_components
from crashlens.sources.schemas import UNITS


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for n, link in pairs:
        by_link.setdefault(link, []).append(n)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    pairs = []
    # A long chain (many rounds without pointer jumping), a hub shared by many nodes, and random links.
    for i in range(40):
        pairs += [(nodes[i], f"chain{i}"), (nodes[i + 1], f"chain{i}")]
    pairs += [(nodes[n], "hub") for n in range(60, 90)]
    pairs += [(rng.choice(nodes), f"r{rng.randint(0, 30)}") for _ in range(40)]
    node_df = spark.createDataFrame([(n,) for n in nodes] + [(None,)], "node string")
    pair_df = spark.createDataFrame(pairs + [(None, "x")], "node string, link string")
    got = {r.node: r.component_id for r in connected_components(node_df, pair_df, "node", "link").collect()}
    assert got == _union_find(nodes, pairs)


def test_only_valid_vins_link(spark):
    # Made-up VINs: the first is valid, the placeholder and the lower-case copy are not.
    valid, placeholder = "1M8GDM9AXKP042788", "00000000000000000"
    rows = [("c1", valid), ("c2", valid), ("c3", placeholder), ("c4", placeholder), ("c5", valid.lower()), ("c6", None)]
    units = spark.createDataFrame([(c, v) for c, v in rows], "CRASH_ID string, VIN string").select(
        *[F.col(f.name) if f.name in ("CRASH_ID", "VIN") else F.lit(None).cast(f.dataType).alias(f.name) for f in UNITS.fields]
    )
    got = {r.CRASH_ID: (r.component_id, r.component_size) for r in vin_linked_crash_components(units).collect()}
    assert got == {"c1": ("c1", 2), "c2": ("c1", 2), "c3": ("c3", 1), "c4": ("c4", 1), "c5": ("c5", 1), "c6": ("c6", 1)}


def test_long_chain_with_smallest_ids_at_both_ends(spark):
    order = [0, *range(2, 400), 1]
    pairs = [(n, f"link{i}") for i, edge in enumerate(zip(order, order[1:])) for n in edge]
    nodes = spark.createDataFrame([(n,) for n in order], "node long")
    links = spark.createDataFrame(pairs, "node long, link string")
    got = connected_components(nodes, links, "node", "link")
    assert {r.component_id for r in got.collect()} == {0}
