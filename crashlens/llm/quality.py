"""Text quality scores from a support vector machine on naive Bayes features.

What sets junk apart is less which words a text uses than how they look, so each
word is reduced to its shape: runs of small letters, capitals, digits and any
other sign, and whether the word merely repeats the one before it.  A feature
says that an n-gram of shapes makes up at least a given share of the text.  Long
shapes are cut into pieces that all count, so a text without spaces is read to its end.

Each feature is scaled by its log-count ratio between good and poor texts (naive
Bayes), and a linear hinge-loss model is fitted to the scaled features by dual
coordinate descent.  Scores are the model's margins mapped to probabilities on
labelled rows that the fit did not see.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.labelled import held_out, training_rows
from crashlens.llm.tables import read

#: Shares of a text, as powers of one half, at which a shape n-gram counts as one more feature.
SHARES = (9, 7, 5, 3, 1)
RUNS = regex.compile(r"(\p{Ll})\p{Ll}*|(\p{Lu})\p{Lu}*|(\p{N})\p{N}*|(\p{L}|\p{M})[\p{L}\p{M}]*|(.)\5*", regex.DOTALL)
#: Runs in a piece of a word's shape.
PIECE = 6
MAX_CACHED_WORDS = 500_000
LONGEST_CACHED = 60


def shape(word: str) -> list[str]:
    """``["Aa%"]`` for ``The%%%``: one sign per run, cut into pieces of six."""
    runs = "".join("a" if m[1] else "A" if m[2] else "9" if m[3] else "x" if m[4] else m[5] for m in RUNS.finditer(word))
    return [runs[i : i + PIECE] for i in range(0, len(runs), PIECE)]


class _Shapes(dict):
    """Shapes of the words seen so far."""

    def __missing__(self, word: str) -> list[str]:
        found = shape(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = found
        return found


def features(text: str, shapes: _Shapes) -> list[str]:
    """The shape n-grams of ``text`` (one and two pieces), each with the shares it reaches."""
    words = text.split()
    if not words:
        return ["empty"]
    seen = list(chain.from_iterable(map(shapes.__getitem__, words)))
    counts = Counter(seen)
    counts.update(Counter(zip(seen, seen[1:])))
    counts["="] = sum(map(str.__eq__, words, words[1:]))
    counts["new"] = len(set(words))
    counts["new pair"] = len(set(zip(words, words[1:])))
    found = []
    for gram, n in counts.items():
        name = gram if isinstance(gram, str) else " ".join(gram)
        found += [f"{name}/{s}" for s in SHARES if n << s >= len(seen)]
    for name in ("new", "new pair"):
        found += [f"{name}>{s}" for s in range(1, 10) if 10 * counts[name] >= s * len(words)]
    return found


def descend(rows: list[np.ndarray], values: np.ndarray, signs: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss model, by dual coordinate descent.

    Row i has the features ``rows[i]`` with the values ``values[rows[i]]`` and the
    class ``signs[i]`` (1 or -1); each step solves one dual variable exactly.
    """
    weights, dual = np.zeros(len(values)), np.zeros(len(rows))
    norms = [float((values[r] ** 2).sum()) for r in rows]
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            if norms[i]:
                x = values[rows[i]]
                slope = signs[i] * (weights[rows[i]] @ x) - 1
                after = min(max(dual[i] - slope / norms[i], 0.0), cost)
                weights[rows[i]] += (after - dual[i]) * signs[i] * x
                dual[i] = after
    return weights


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that maps margins to the chance of label 1."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    beta = np.array([1.0, 0.0])
    smooth = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta -= np.linalg.solve(hessian, x.T @ (p - smooth) + 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def fit(names: list[str], texts: list[np.ndarray], labels: np.ndarray, least: int = 5, cost: float = 1.0, rounds: int = 20) -> tuple[dict[str, float], float]:
    """Feature weights and bias whose sum is the log odds of label 1.

    Text i has the features ``names[j]`` for each j in ``texts[i]``; those of fewer
    than ``least`` texts are left out.
    """
    counts = np.bincount(np.concatenate(texts), minlength=len(names))
    number = {"bias": 0} | {names[j]: i + 1 for i, j in enumerate(sorted(np.flatnonzero(counts >= least), key=names.__getitem__))}
    at = np.array([number.get(name, -1) for name in names])
    rows = [np.append(0, np.sort(at[t][at[t] > 0])) for t in texts]
    good, poor = (
        np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == label] or [np.zeros(0, np.int64)]), minlength=len(number)) + 1.0
        for label in (1, 0)
    )
    ratio = np.log(good / (labels.sum() + 2)) - np.log(poor / ((1 - labels).sum() + 2))
    kept = np.arange(len(rows)) % 5 > 0
    model = lambda chosen: ratio * descend([rows[i] for i in chosen], ratio, 2 * labels[chosen] - 1, cost, rounds)
    trial, rest = model(np.flatnonzero(kept)), np.flatnonzero(~kept)
    slope, offset = calibrate(np.array([trial[rows[i]].sum() for i in rest]), labels[rest]) if len(rest) else (1.0, 0.0)
    weights = model(np.arange(len(rows)))
    return {f: slope * float(weights[i]) for f, i in number.items() if weights[i]}, offset + slope * float(weights[number["bias"]])


def quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    folds: int = 5,
    most_labelled: int = 20_000,
    threshold: float = 0.3,
) -> DataFrame:
    """Quality of every row of ``docs``: ``id_col``, held_out, score (0 to 1) and predicted (0 or 1).

    The model is fitted on up to ``most_labelled`` labelled rows outside the test
    fold.  Null reads as empty, and a text without words has a feature of its own;
    repeated rows are scored one by one.  Without labelled rows every score is 0.5.
    """
    def label_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes()
        for batch in batches:
            found = [features(t.as_py() or "", shapes) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column(1)], ["features", "label"])

    sample = training_rows(docs, labels, id_col, text_col, label_col, folds, most_labelled)
    rows = sample.mapInArrow(label_features, "features array<string>, label int").toArrow()
    found = {}, 0.0
    if rows.num_rows:
        lists = rows["features"].combine_chunks()
        codes = lists.flatten().dictionary_encode()
        texts = np.split(codes.indices.to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy())[:-1])
        found = fit(codes.dictionary.to_pylist(), texts, rows["label"].to_numpy().astype(float))
    model = docs.sparkSession.sparkContext.broadcast(found)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights, bias), shapes = model.value, _Shapes()
        for batch in batches:
            sums = [bias + sum(weights.get(f, 0.0) for f in features(t.as_py() or "", shapes)) for t in batch.column(1)]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(scan, f"id {kind}, score double").select(
        F.col("id").alias(id_col),
        held_out("id", folds).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside the test fold."""
    return quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
