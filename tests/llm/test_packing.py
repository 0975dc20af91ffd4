"""Packed pieces put together again give each document's tokens."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm.packing import pack, plan_sequences


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_round_trip(spark, tokenizer):
    rng = random.Random(2)
    letters = "aé 's\n\t b1.,|漢 \x1c\x85ʰ  €…Ǆ"
    # Texts made up for the test, with nulls, odd white space, a special token's name and repeated ids.
    texts = [None, "", " ", "a <|endoftext|> b", "it's  we'll\n\n x", "word " * 9000, "ab" * 3000]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 4000))) for _ in range(60)]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, length int").repartition(3)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in enumerate(texts)}
    packed = pack(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    for i, want in ids.items():
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) == len(want)
        assert all(r.length == 2048 for r in pieces[1:])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(len(x) for x in ids.values())
    assert len(by_sequence) <= 1.1 * total / 2048 + 1


def test_plan_holds_every_piece_and_fills_sequences():
    rng = np.random.default_rng(4)
    for histogram in (rng.integers(0, 60, 513), np.bincount([100] * 999 + [512] * 3, minlength=513), np.zeros(513, int)):
        histogram[0] = 0
        packed = np.zeros(513, int)
        plan = plan_sequences(histogram)
        for lengths, repeats in plan:
            assert sum(lengths) <= 512
            np.add.at(packed, lengths, repeats)
        assert (packed == histogram).all()
    histogram = rng.integers(0, 60, 513) * (np.arange(513) > 0)
    assert sum(repeats for _, repeats in plan_sequences(histogram)) <= 1.002 * best_fit_decreasing(histogram)


def best_fit_decreasing(histogram):
    """Number of sequences when each piece, longest first, goes where it leaves the least room."""
    room, made = np.zeros(len(histogram), int), 0
    for n in range(len(histogram) - 1, 0, -1):
        for _ in range(histogram[n]):
            fits = np.flatnonzero(room[n:])
            at = n + fits[0] if len(fits) else len(histogram) - 1
            made += not len(fits)
            room[at] -= bool(len(fits))
            room[at - n] += 1
    return made


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
