"""Counts, unigram scores and held-out gain against plain counting."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from crashlens.llm.language_model import TEST, score_texts


def tokens_of(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*text.encode().split(), None]


def test_scores(spark):
    rng = random.Random(8)
    # Made-up language in which each word is mostly followed by the next one.
    texts = []
    for _ in range(400):
        word, words = rng.randrange(50), []
        for _ in range(rng.randint(0, 60)):
            word = (word + 1) % 50 if rng.random() < 0.9 else rng.randrange(50)
            words.append(rng.choice("wW") + str(word))
        texts.append(" ".join(words))
    texts += [None, "", "never seen", texts[0], "w1 " * 30000]
    folds = [i % 10 if i % 10 < 1 else 2 if i % 10 == 1 else 1 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, folds)), "doc_id long, text string, fold int").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, F.col("fold"), block_bytes=4000).collect()}
    counts = Counter(t for text, fold in zip(texts, folds) if fold != TEST for t in tokens_of(text))
    total, distinct = sum(counts.values()), len(counts)
    gain = 0.0
    for i, text in enumerate(texts):
        tokens, r = tokens_of(text), got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert np.isclose(r.base_score, sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens))
        gain += (r.score - r.base_score) * (folds[i] == TEST)
    assert gain > 0.3 * sum(got[i].n_tokens for i in got if folds[i] == TEST)
    assert all(r.score < 0 for r in got.values())


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(1)).count() == 0
