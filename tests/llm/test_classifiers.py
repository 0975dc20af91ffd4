"""Classifiers on held-out rows, and the effect of counterfactual texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from crashlens.llm import quality, toxicity

WORDS = [f"word{i}" for i in range(200)]


def test_identity_terms_earn_no_weight():
    # Sentences made up for the test: one group occurs mostly in hostile ones.
    rng = random.Random(0)
    sets, labels = [], []
    for i in range(600):
        hostile = i % 3 == 0
        words = {rng.choice(WORDS).encode() for _ in range(8)}
        words |= {b"awful"} if hostile and rng.random() < 0.8 else set()
        words |= {b"immigrants"} if rng.random() < (0.7 if hostile else 0.05) else set()
        sets.append(words)
        labels.append(float(hostile))
    fair, _ = toxicity.fit(sets, np.array(labels), fairness=100.0)
    plain, _ = toxicity.fit(sets, np.array(labels), fairness=0.0)
    swing = lambda w: abs(w.get(b"immigrants", 0) - w.get(b"citizens", 0))
    assert swing(fair) < 0.1 * swing(plain)
    assert fair[b"awful"] > 1


def test_stems_of_identity_terms_earn_no_weight():
    # Sentences made up for the test: one group, in several forms, occurs mostly in hostile ones.
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(900):
        hostile = i % 3 == 0
        words = [rng.choice(WORDS) for _ in range(8)]
        words += ["awful"] if hostile and rng.random() < 0.8 else []
        if rng.random() < (0.7 if hostile else 0.05):
            words.append(rng.choice(["immigrants", "immigrant", "immigration"]))
        elif rng.random() < 0.5:
            words.append("citizens")
        texts.append(" ".join(words).encode())
        labels.append(float(hostile))
    sets = list(toxicity.word_sets(texts))
    model = toxicity.fit(sets, np.array(labels))
    named, other = (toxicity.scores(pa.array([w]), model)[0] for w in ("immigrants", "citizens"))
    assert named < 0.5 and abs(named - other) < 0.1
    assert toxicity.scores(pa.array(["immigration"]), model)[0] < 0.5
    assert model[0][b"awful"] > 1


def test_both_classifiers_on_unseen_rows(spark):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(900):
        words = [rng.choice(WORDS) for _ in range(40)]
        toxic, good = int(i % 7 == 0), int(i % 4 > 0)
        if toxic:
            words[3] = words[9] = "scoundrel"
        if not good:
            words = [w + "%%%" for w in words]
        docs.append((i, " ".join(words), i))
        labels.append((i, good, toxic))
    docs += [(None, "word1", 0), (900, None, 0), (901, "", 0), (901, "", 0), (902, "word1 " * 50000, 0)]
    labels += [(None, 1, 1), (5000, None, None), (903, 7, 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score int")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = quality.quality(docs, labels).collect()
    assert len(rows) == 905 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert len(held) > 100 and np.mean([r.predicted == (r.doc_id % 4 > 0) for r in held]) > 0.97
    model = toxicity.learn(docs, labels)
    rows = toxicity.toxicity(docs, model).collect()
    assert np.mean([r.predicted == (r.doc_id % 7 == 0) for r in rows if r.doc_id is not None and r.doc_id < 900]) > 0.97
    assert toxicity.without_toxic(docs, model).count() == 905 - sum(r.predicted for r in rows)
    nothing = labels.limit(0)
    assert {r.predicted for r in toxicity.toxicity(docs, toxicity.learn(docs, nothing)).collect()} == {0}
    assert {r.score for r in quality.quality(docs, nothing).collect()} == {0.5}
    assert quality.quality(docs.limit(0), labels).count() == 0


def test_texts_without_spaces_are_read_to_their_end():
    # Sentences made up for the test; the second one turns into junk late.
    clean = "春眠不觉晓，处处闻啼鸟。" * 40
    spoilt = clean[:400] + "#%@!" * 40
    found = [set(quality.features(t, quality._Shapes())) for t in (clean, spoilt)]
    assert found[0] != found[1] and any("#" in f for f in found[1])
    assert quality.shape("The%%%") == ["Aa%"] and quality.shape("a1" * 5) == ["a9a9a9", "a9a9"]
