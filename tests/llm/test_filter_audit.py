"""Text counts and filter orders against plain versions that take one text after another."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from crashlens.llm import byte_counts, filter_audit
from crashlens.llm.byte_counts import count_texts
from crashlens.llm.filter_audit import FILTERS, audit, text_measures, with_labels


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))


@pytest.mark.parametrize("block", [8, 100, 1 << 20])
def test_counts_match_plain_version(monkeypatch, block):
    monkeypatch.setattr(byte_counts, "BLOCK", block)
    rng = random.Random(block)
    signs = "aab B\t\n\r\v\f#|éÉ漢 \x1c😀Z$ "
    for _ in range(40):
        texts = ["".join(rng.choice(signs) for _ in range(rng.choice([0, 1, 5, 60, 300]))) for _ in range(rng.randint(0, 9))]
        texts.append(f"{'x' * rng.choice([31, 32, 33, 70])} " * 3)
        got = zip(*(c.tolist() for c in count_texts(t.encode() for t in texts)))
        assert list(got) == [plain_counts(t) for t in texts]


def test_equal_hashes_are_told_apart(monkeypatch):
    # A base of zero gives all words behind the first byte the same hash.
    monkeypatch.setattr(byte_counts, "BASE", 0)
    monkeypatch.setattr(byte_counts, "BASE_INVERSE", 0)
    text = " ab ac ab ad bb ba a" + " averylongwordthatgoesonandonandonandon1 averylongwordthatgoesonandonandonandon2" * 2
    assert count_texts([text.encode()]).distinct_words.tolist() == [plain_counts(text)[1]]


def plain_audit(docs: list, labels: dict) -> dict:
    found = {}
    for source in {s or "" for _, _, s in docs}:
        fails = []
        for i, text, s in docs:
            if (s or "") == source:
                words, distinct, capitals, size, symbols = plain_counts(text or "")
                copy = any((t or "") == (text or "") and j < i for j, t, _ in docs)
                bad = {"A": words < 200, "B": 100 * distinct < 50 * words, "C": 100 * capitals > 2 * size, "D": symbols > 0, "E": copy}
                fails.append(({f for f in bad if bad[f]}, labels.get(i, (0, 0))))
        share, rows = Counter(), {}
        for order in permutations("ABCDE"):
            left = fails
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[0]]
                left = [x for x in left if f not in x[0]]
                share[f] += len(gone)
                rows["".join(order), step] = [
                    len(left), len(gone), sum(f in x[0] for x in fails) - len(gone), sum(x[0] == {f} for x in fails),
                    sum(x[1][0] == 1 for x in gone), sum(x[1][1] == 1 for x in gone),
                ]
        found |= {(source, order, step): (*row, share[order[step - 1]]) for (order, step), row in rows.items()}
    return found


def test_every_order_matches_plain_version(spark):
    rng = random.Random(4)
    words = ["Word", "word", "other", "plain", "ANOTHER", "and", "of", "a|b"]
    texts = [" ".join(rng.choice(words[: rng.randint(2, 8)] + [str(rng.random())]) for _ in range(rng.choice([3, 199, 200, 420]))) for _ in range(25)]
    texts += [None, "", "", "#", texts[0], " ".join(f"w{n}" for n in range(300))]
    docs = [(i * 7 % 200, rng.choice(texts), rng.choice(["web", "news", "", None])) for i in range(200)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 200, 3)}
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, part string, words int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    rows = audit(with_labels(text_measures(table), marks), FILTERS).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in rows} == plain_audit(docs, labels)
    assert len(rows) == 3 * 600


def test_odd_rows(spark):
    rows = [(None, "same", "s"), (5, "same", "s"), (5, "same", "s"), (6, "same", "s"), (None, "lone", "s"), (7, "x " * 3_000_000, "s")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = sorted((str(r.id), r.words, r.is_copy) for r in text_measures(docs).collect())
    assert got == [("5", 1, False), ("5", 1, False), ("6", 1, True), ("7", 3_000_000, False), ("None", 1, False), ("None", 1, True)]
    assert text_measures(docs.limit(0)).count() == 0
    labels = spark.createDataFrame([], "doc_id int, quality int, toxic int")
    assert audit(with_labels(text_measures(docs.limit(0)), labels), filter_audit.FILTERS).count() == 0
