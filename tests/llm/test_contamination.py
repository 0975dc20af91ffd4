"""Benchmark hits against a plain comparison of word windows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from crashlens.llm.contamination import contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        n = min(13, len(item))
        for i in range(len(item) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == item[i : i + n]:
                    hit |= set(range(j, j + n))
                    ids |= {str(item_id)} if item_id is not None else set()
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("part_bytes", [8 << 20, 400])
def test_hits_match_plain_comparison(spark, part_bytes):
    rng = random.Random(1)
    vocabulary = ["the", "Of", "é", "x9", "ab", "a"]
    item = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, item(20)), (10, item(16)), (2, item(13)), (3, "two words"), (4, None), (5, "?!"), (None, item(14)), (1, item(15))]
    texts = [None, "", "...", "two WORDS", "two-words two", "twowords two wordsé", "x " * 90000]
    texts += [f"{item(5)}, {rng.choice([items[i][1] for i in (0, 1, 2, 6, 7)])}; {item(8)}" for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: r for r in contamination(docs, benchmark, part_bytes=part_bytes).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == plain(text, items), text
        covered = [w for s in got[i].spans for w in words_of(text[s.start : s.end])]
        assert len(covered) == got[i].n_hit
    clean = without_contaminated(docs.withColumn("found", F.col("doc_id")), benchmark, part_bytes=part_bytes)
    assert clean.columns == ["doc_id", "text", "found"]
    assert {r.found for r in clean.collect()} == {i for i, r in got.items() if not r.n_hit or 20 * r.n_hit < r.n_words}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id int, text string")
    nothing = docs.select(docs.doc_id.alias("item_id"), "text").limit(0)
    assert [r.n_hit for r in contamination(docs, nothing).collect()] == [0, 0]
    assert contamination(docs.limit(0), nothing).count() == 0
    assert without_contaminated(docs, nothing).count() == 2
