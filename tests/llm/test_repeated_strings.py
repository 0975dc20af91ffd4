"""Repeated strings against a plain index of all substrings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from crashlens.llm import repeated_strings
from crashlens.llm.repeated_strings import remove_repeated_strings, repeated_spans


def plain(texts: list[bytes], size: int) -> list[tuple[bytes, int]]:
    counts = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    result = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if counts[t[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result.append((bytes(b for b, g in zip(t, gone) if not g), spans))
    return result


def test_matches_plain_index(spark):
    rng = random.Random(6)
    for size in (64, 72):
        letters = "abcdefgh é漢\0"
        text = lambda n: "".join(rng.choice(letters) for _ in range(n))
        shared = [text(n) for n in (size - 8, size, size + 5, 150, 300)]
        # Texts made up for the test, with runs of one letter, periods, copies, nulls and texts that touch.
        texts = [None, "", "a" * 200, "a" * (size - 1), "ab" * 150, "xyz" * 20 + "q", shared[3], text(500)]
        texts += ["".join(rng.choice([text(rng.randint(0, 60)), rng.choice(shared)]) for _ in range(rng.randint(1, 6))) for _ in range(40)]
        texts += [texts[-1], texts[-2][:120]]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
        got = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in remove_repeated_strings(docs, min_bytes=size).collect()}
        want = plain([(t or "").encode() for t in texts], size)
        assert got == dict(enumerate(want))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x" * 40 + "y" * 30)] * 2 + [(None, "z" * 10)], "doc_id int, text string")
    assert sorted(len(r.kept) for r in remove_repeated_strings(docs, min_bytes=64).collect()) == [0, 0, 10]
    assert remove_repeated_strings(docs.limit(0)).count() == 0


def test_common_notice_in_different_surroundings(spark, monkeypatch):
    expand = repeated_strings._expand

    def bounded(pieces, *rest):
        groups = pieces.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("size"), F.count(F.lit(1)).alias("different"))
        assert groups.where("size > 2000 and different > 1").isEmpty()
        return expand(pieces, *rest)

    monkeypatch.setattr(repeated_strings, "_expand", bounded)
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    # Notices made up for the test: shorter than the sought length, just as long, and longer.
    for size, notice in ((64, text(50)), (64, text(63)), (72, text(72)), (72, text(90))):
        texts = [text(rng.randint(0, 90)) + notice + text(rng.randint(0, 90)) for _ in range(150)]
        docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("key", F.xxhash64("text"))
        got = {r.of_id: r.runs for r in repeated_spans(docs, "id", "text", size, 2000).collect()}
        for i, (kept, _) in enumerate(plain([t.encode() for t in texts], size)):
            gone = {b for run in got.get(i, []) for b in range(run.start, run.end)}
            assert bytes(c for b, c in enumerate(texts[i].encode()) if b not in gone) == kept


def test_a_group_is_compared_in_small_batches_of_whole_anchors(monkeypatch):
    rng = random.Random(9)
    text = lambda n: bytes(rng.choice(b"abcdefgh") for _ in range(n))
    # Stretches made up for the test: those of one anchor share a passage.
    anchors = [rng.randrange(-50, 50) for _ in range(600)]
    passages = {a: text(80) for a in anchors}
    strings = [text(rng.randint(0, 40)) + passages[a] + text(rng.randint(0, 40)) for a in anchors]
    want = repeated_strings.repeated_starts(strings, 64)
    batches = []
    monkeypatch.setattr(repeated_strings, "BATCH", 4000)
    whole = repeated_strings.repeated_starts
    monkeypatch.setattr(repeated_strings, "repeated_starts", lambda part, size: batches.append(sum(map(len, part))) or whole(part, size))
    got = repeated_strings.starts_by_anchor(strings, np.array(anchors), 64)
    assert all(np.array_equal(a, b) for a, b in zip(got, want, strict=True))
    largest = max(sum(len(s) for s, a in zip(strings, anchors) if a == anchor) for anchor in passages)
    assert sum(batches) == sum(map(len, strings)) and max(batches) <= 4000 + largest
