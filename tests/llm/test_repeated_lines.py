"""Cleaned texts against a plain version, and that removing documents undoes adding them."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from crashlens.llm.cuckoo import CuckooFilter
from crashlens.llm.repeated_lines import LineIndex


def plain_clean(index: dict[int, str | None], docs: dict[int, str | None], min_documents: int, min_characters: int) -> dict:
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in index.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_characters:
                holders[key(line)].add(i)
    found = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        gone = [n for n, line in enumerate(lines) if len(holders[key(line)]) >= min_documents and max(holders[key(line)]) != i]
        found[i] = (text and "\n".join(line for n, line in enumerate(lines) if n not in gone), len(lines), gone)
    return found


def cleaned(index: LineIndex, docs) -> dict:
    return {r.doc_id: (r.text, r.n_lines, r.dropped_lines) for r in index.clean(docs).collect()}


def test_documents_come_and_go(spark):
    rng = random.Random(8)
    shared = [f"Line {n} that is Shared by some of the {'É' * (n % 3)} texts" for n in range(25)] + ["short", "", "twenty characters ok"]
    texts = {}
    for i in range(120):
        lines = [rng.choice(shared) if rng.random() < 0.5 else f"only here {i} {rng.random()}" for _ in range(rng.randint(1, 8))]
        texts[i * 997] = "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([line, line.upper()]) for line in lines)
    texts |= {5: None, 6: "", 7: "\n\n", 8: "word " * 300_000, 9: "\n".join([shared[0]] * 50_000)}
    # The extra columns clash with names that the operator uses.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, n_lines int, lost string")
    index = LineIndex(spark, min_documents=4, lines_per_shard=64)
    assert cleaned(index, docs) == plain_clean({}, texts, 4, 20)
    index.add(docs.where("doc_id % 2 = 0"))
    even = {i: t for i, t in texts.items() if i % 2 == 0}
    first = cleaned(index, docs)
    assert first == plain_clean(even, texts, 4, 20)
    index.add(docs)
    assert cleaned(index, docs) == plain_clean(texts, texts, 4, 20)
    index.remove(docs.where("doc_id % 2 = 1"))
    assert cleaned(index, docs) == first
    index.remove(docs)
    assert cleaned(index, docs) == plain_clean({}, texts, 4, 20)


def test_odd_rows(spark):
    line = "one line of more than twenty characters"
    rows = [(None, line), (3, line), (3, line), (4, line), (4, "other"), (5, f"{line}\n{line}"), (6, f"a\n{line}")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    index = LineIndex(spark)
    index.add(docs)
    got = sorted((str(r.doc_id), r.text) for r in index.clean(docs).collect())
    assert got == [("3", ""), ("3", ""), ("4", ""), ("4", "other"), ("5", ""), ("6", f"a\n{line}"), ("None", line)]
    empty = LineIndex(spark)
    empty.add(docs.limit(0))
    assert empty.clean(docs.limit(0)).count() == 0 and empty.clean(docs).count() == len(rows)


def test_filter_forgets_what_is_removed():
    keys = np.random.default_rng(2).integers(-(1 << 63), (1 << 63) - 1, 40_000)
    held = CuckooFilter(1 << 7)
    held.add(keys[:520])
    assert held.spill and held.holds(keys[:520]).all()
    held.remove(keys[:500])
    assert held.holds(keys[500:520]).all() and (held.slots > 0).sum() + len(held.spill) == 20
    wide = CuckooFilter(1 << 13, CuckooFilter(1 << 13).slots.tobytes())
    wide.add(keys[:20_000])
    assert wide.holds(keys[:20_000]).all() and wide.holds(keys[20_000:]).mean() < 0.001
