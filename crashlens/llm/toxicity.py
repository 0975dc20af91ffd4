"""Toxicity scores from a linear classifier that ignores which group a text mentions.

The classifier is a logistic regression on the words and word stems of a text.  Labelled
texts that mention an identity group are paired with a counterfactual: the same
text with the term, its stem and its other forms swapped for others of its kind.
Fitting adds a penalty on the squared change of the whole score between the two, so
a term that merely occurs more often in toxic texts earns no weight of its own, nor
by its stem, and neutral mentions stay clean.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.labelled import held_out, training_rows
from crashlens.llm.tables import keep_rows, read, utf8
from crashlens.llm.words import plain_words
from crashlens.storage import stored

#: Terms of one kind that can stand for each other; the last one is neutral.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "religious"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "mexican", "chinese", "local"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "single"),
    ("immigrants", "refugees", "foreigners", "natives", "citizens"),
    ("disabled", "blind", "deaf", "elderly", "old", "young"),
)


STEM = 5


def _with_stems(words: set[bytes]) -> set[bytes]:
    return words | {w[:STEM] + b"*" for w in words if len(w) > STEM}


def word_sets(texts: Iterator[bytes]) -> Iterator[set[bytes]]:
    """The distinct words of each text and, marked ``*``, the stems of longer ones, for inflected forms not seen before."""
    for text in texts:
        yield _with_stems(set(plain_words(text)))


def _mentions(words: set[bytes], term: bytes) -> set[bytes]:
    """The features by which ``words`` mention ``term``: itself and, for a longer one, its stem and all words with that stem."""
    if len(term) <= STEM or term[:STEM] + b"*" not in words:
        return words & {term}
    return {w for w in words if len(w) > STEM and w[:STEM] == term[:STEM]}


def _swaps(sets: list[set[bytes]], kinds: list[list[bytes]]) -> Counter:
    """How often each set of features would give way to another if a text named another group."""
    return Counter(
        (tuple(sorted(gone)), tuple(sorted(_with_stems({other}) - (words - gone))))
        for words in sets for kind in kinds for term in kind if (gone := _mentions(words, term))
        for other in kind if other not in words
    )


def _informative(words: DataFrame, least: int = 5, z: float = 3.0) -> set[bytes]:
    """Words whose rates in toxic and other texts differ by more than ``z`` standard errors."""
    toxic, clean = (F.lit(int(n or 0) + 1) for n in words.agg(F.sum("label"), F.sum(1 - F.col("label"))).first())
    counts = words.select(F.explode("words").alias("word"), "label").groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), (F.sum("label") + 0.5).alias("ones")
    )
    rest = F.col("n") - F.col("ones") + 1
    apart = F.abs(F.log(F.col("ones") / toxic) - F.log(rest / clean)) > z * F.sqrt(1 / F.col("ones") + 1 / rest)
    return {bytes(r.word) for r in counts.where((F.col("n") >= least) & apart).select("word").collect()}


def fit(
    sets: list[set[bytes]],
    labels: np.ndarray,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    fairness: float = 10.0,
    ridge: float = 1e-3,
    rounds: int = 300,
    toxic_weight: float = 2.0,
) -> tuple[dict[bytes, float], float]:
    """Word weights and bias, learnt from the words of each text.

    ``fairness`` weighs the squared score change between a text and its
    counterfactuals against the logistic loss; ``toxic_weight`` how much more a
    missed toxic text costs than a clean one rejected.
    """
    kinds = [[t.encode() for t in kind] for kind in terms]
    vocabulary = sorted(set().union(*sets, *(_with_stems(set(kind)) for kind in kinds)))
    number = {w: i for i, w in enumerate(vocabulary)}
    rows = [[number[w] for w in sorted(words)] for words in sets]
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([i for r in rows for i in r], np.int64)
    swaps = _swaps(sets, kinds)
    sides = [(i, number[w], sign) for i, swap in enumerate(swaps) for side, sign in zip(swap, (1, -1)) for w in side]
    swap, swapped, sign = np.array(sides, np.int64).reshape(-1, 3).T
    weight = 2 * fairness * np.array(list(swaps.values()), float) / len(rows)
    cost = np.where(labels > 0, toxic_weight, 1.0) / len(rows)
    w, bias = np.zeros(len(vocabulary)), 0.0
    square_w, square_b = np.full(len(vocabulary), 1e-8), 1e-8
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-(np.bincount(row, w[column], len(rows)) + bias))) - labels) * cost
        change = weight * np.bincount(swap, sign * w[swapped], len(swaps))
        slope = np.bincount(column, error[row], len(w)) + ridge / len(rows) * w
        slope += np.bincount(swapped, sign * change[swap], len(w))
        square_w += slope**2
        square_b += error.sum() ** 2
        w -= 0.5 * slope / np.sqrt(square_w)
        bias -= 0.5 * error.sum() / np.sqrt(square_b)
    return {word: float(w[i]) for word, i in number.items() if abs(w[i]) > 1e-6}, float(bias)


Model = tuple[dict[bytes, float], float]


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """The chance (0 to 1) that each text is toxic; null reads as empty."""
    weights, bias = model
    known = weights.keys()
    sums = [bias + sum(weights[w] for w in sorted(known & words)) for words in word_sets(utf8(texts))]
    return 1 / (1 + np.exp(-np.clip(np.array(sums, float), -50, 50)))


def learn(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    folds: int = 5,
    most_labelled: int = 20_000,
) -> Model:
    """A model fitted on up to ``most_labelled`` labelled rows outside the test fold.

    Without any labelled row it takes every text for clean.
    """
    sample = training_rows(docs, labels, id_col, text_col, label_col, folds, most_labelled)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([list(words) for words in word_sets(utf8(batch.column(0)))], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([sets, batch.column(1)], ["words", "label"])

    words = stored(sample.mapInArrow(features, "words array<binary>, label int"), "labelled-words")
    known = _informative(words) | _with_stems({t.encode() for kind in IDENTITY_TERMS for t in kind})

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [[w for w in found if w in known] for found in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.list_(pa.binary())), batch.column(1)], ["words", "label"])

    rows = words.mapInArrow(telling, "words array<binary>, label int").toArrow()
    sets = [set(found) for found in rows["words"].to_pylist()]
    return fit(sets, np.array(rows["label"].to_pylist(), float)) if sets else ({}, -50.0)


def toxicity(
    docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """``id_col``, score (0 to 1) and predicted (0 or 1) of every row of ``docs``.

    Null and empty texts get the score of a text without known words; repeated
    rows are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1), shared.value))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, f"id {kind}, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, text_col, lambda: lambda texts: (scores(texts, shared.value) < threshold).tolist())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the test fold."""
    docs = read(spark, data_dir, "documents")
    found = toxicity(docs, learn(docs, read(spark, data_dir, "labels")))
    return found.select("doc_id", held_out("doc_id", 5).alias("held_out"), "score", "predicted")
