"""License phrases against a plain search, and notices with small changes."""

from __future__ import annotations

import random
import re

from crashlens.llm.licenses import PHRASES, scan_licenses


def test_phrases_match_plain_search(spark):
    rng = random.Random(4)
    pieces = ["CC", "by", "cc-BY", "General Public", "license", "all rights", "Reserved", "é", "rights reserved.", "x9", "...", "public"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randint(0, 80))) for _ in range(60)]
    texts += [None, "", "?", "all rights reserved " * 9000, "ccby general-public-license"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        want = sorted(
            (label, at) for phrase, label in PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        )
        assert got[i].n_words == len(words)
        assert sorted((s.label, s.start) for s in got[i].spans if s.exact) == want


def test_notice_with_changes(spark):
    # Texts made up for the test: a notice with a word added and one left out, and words of it out of order.
    changed = "intro. Permission is hereby granted, free of any charge, to any person obtaining copy of this software and associated documentation files"
    mixed = "files documentation associated software copy person charge free granted hereby is permission"
    docs = spark.createDataFrame([(1, changed), (2, mixed)], "doc_id long, text string")
    got = {r.doc_id: [s.label for s in r.spans] for r in scan_licenses(docs).collect()}
    assert got == {1: ["mit"], 2: []}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_common_wordings_of_short_notices(spark):
    want = {
        "Released under MIT License": ["mit"],
        "Distributed under the MIT license.": ["mit"],
        "Released under the BSD license": [],
        "Licensed under the Apache License 2.0": ["apache-2.0"],
        "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
        "Published under CC BY-NC 4.0": ["cc-by-nc"],
        "Licensed under CC BY-SA 4.0": ["cc-by-sa"],
        "Licensed under CC BY 4.0": [],
        "Licensed under the GNU General Public License, version 3": ["gpl-3"],
        "Licensed under the GNU General Public License, version 2": [],
        "released under the": [],
    }
    docs = spark.createDataFrame([(f"Some code. {text}",) * 2 for text in want], "doc_id string, text string")
    got = {r.doc_id[11:]: [s.label for s in r.spans if not s.exact] for r in scan_licenses(docs).collect()}
    assert got == want
