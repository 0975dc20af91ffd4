"""Winnowed hashes and edited texts against plain versions."""

from __future__ import annotations

import hashlib
import random

from crashlens.llm.winnowing import PLACE_BITS, document_fingerprints, fingerprint


def test_windows_share_hashes_and_places(spark):
    rng = random.Random(2)
    passage = [f"p{rng.randrange(10**6)}" for _ in range(11)]
    texts = []
    for _ in range(30):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(0, 40))]
        at = rng.randint(0, len(words))
        texts.append(" ".join([*words[:at], *passage, *words[at:]]))
    texts += [None, "", " \n\t", "one", "One", "a b c", "x " * 30000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    kept = {r.doc_id: r.kept for r in fingerprint(docs).collect()}
    hashes = {i: {k >> PLACE_BITS for k in ks} for i, ks in kept.items()}
    # Eleven shared words hold a whole window of eight four-word grams.
    assert all(hashes[i] & hashes[j] for i in range(30) for j in range(30))
    assert kept[30] == kept[31] == kept[32] == []
    assert len(kept[33]) == 1 and kept[33] == kept[34] and len(kept[35]) == 1
    last = (1 << PLACE_BITS) - 1
    for i, ks in kept.items():
        places = [last - (k & last) for k in ks]
        n = len((texts[i] or "").split())
        grams = max(n - 3, min(n, 1))
        assert places == sorted(places)
        if places:
            edges = [-1, *places, grams]
            assert all(b - a <= 8 for a, b in zip(edges, edges[1:]))
    # All grams but the last few are equal: the rightmost of each window stays.
    assert [last - (k & last) for k in kept[36]][:3] == [7, 8, 9]


def test_edited_texts(spark, tmp_path):
    texts = {0: "abcd efgh", 5: None, 9000: "é" * 9, 9001: "x", 40000: "word " * 40}
    # Ids far apart: other runs, other groups of runs, and below zero.
    rng = random.Random(7)
    for bits in (*range(30, 63, 4), 63):
        texts[rng.getrandbits(bits)] = f"far apart {bits} " * bits
        texts[-rng.getrandbits(bits) - 1] = f"below zero {bits} " * bits
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(texts)
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        text, other = texts[i] or "", texts[following] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + other[:quarter]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
