"""Fingerprints and groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from crashlens.llm.near_duplicates import _candidates, _links, allocate, near_duplicates, simhash


def plain_simhash(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(values: dict[int, int], distance: int) -> dict[int, int]:
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            for j in values:
                if (values[i] ^ values[j]).bit_count() <= distance and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_simhash_matches_plain_version():
    for text in ["", "  \n", "One", "one two", "A b c", "É a b c\x0bd e É", "x y z " * 40000]:
        assert simhash(text.encode()) == plain_simhash(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(250)]
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(250)] = rng.choice(words)
            texts.append(" ".join(copy))
    # Rows made up for the test: nulls, blanks, repeats, one very long text.
    texts += [None, "", " \n", "short", "SHORT", texts[0], "word " * 50000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: plain_simhash(t or "") for i, t in enumerate(texts)}
    labels = groups_of(prints, 2)
    assert got == {i: (f"{prints[i]:016x}", labels[i]) for i in prints}


def test_every_distance_links_exactly(spark):
    rng = random.Random(9)
    values = {}
    for i in range(0, 60, 6):
        base = rng.getrandbits(64)
        for j in range(6):
            values[i + j] = base
            for b in rng.sample(range(64), rng.randint(0, 3)):
                values[i + j] ^= 1 << b
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in values.items()]
    prints = spark.createDataFrame(signed, "id long, fp long")
    for distance in (0, 1, 2):
        edges = _links(_candidates(prints, distance), distance).collect()
        label = {i: i for i in values}
        for _ in values:
            for e in edges:
                label[e.a] = label[e.b] = min(label[e.a], label[e.b])
        assert label == groups_of(values, distance)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "lone text here")], "doc_id int, text string")
    got = sorted((r.doc_id is None, r.component_id) for r in near_duplicates(docs).collect() if r.component_id is not None)
    assert got == [(False, 4), (False, 4), (True, 4)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_thresholds_follow_the_number_of_texts():
    ones, halves = np.full(64, 0.5), [list(range(32)), list(range(32, 64))]
    _, chosen = allocate(10**9, ones * 10**9, halves, 2)
    assert sum(chosen) == 1
