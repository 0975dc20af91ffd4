"""Log probabilities of texts under a bigram model smoothed by deleted interpolation.

The chance of a word after its context mixes three estimates: the bigram's share
of the context's occurrences, the word's share of all tokens, and an equal share
for every known word and one unknown.  The mixture weights depend on how often
the context was seen.  They are learnt by expectation-maximisation on texts whose
own counts were left out; the final estimates then use all training texts.

Counts of a corpus fit no single machine.  Texts are stored in blocks of a few
megabytes; each block asks for the counts of its distinct n-grams, dealt out by
hash.  Each hash range adds up what all blocks hold and answers every block in the
order asked, and the blocks are scored from the answers.  A word that makes up a
tenth of the corpus is one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read
from crashlens.storage import stored

#: Stands for the end of a text, and as context for its start.
END = 0x9E3779B97F4A7C15
KEY_BITS = 40
#: Steps per doubling in which estimates are binned for learning the weights.
STEPS = 4
TEST, TRAIN, TRIAL = 0, 1, 2


class Totals(NamedTuple):
    tokens: int
    words: int


def token_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each token: the words between ASCII white space, A-Z in lower case, then the end."""
    words = (text or "").encode().lower().split()
    found = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)
    return np.append(found, np.uint64(END))


class _Block:
    """The texts of a block as distinct unigram and bigram keys of ``bits`` + 40 bits, and where each token has its own."""

    def __init__(self, texts: list[str | None], bits: int):
        each = [token_hashes(t) for t in texts]
        self.sizes = np.array([len(h) for h in each])
        tokens = np.concatenate(each)
        # The token before a text's first is the end of the text before it.
        context = np.roll(tokens, 1)
        pairs = (context * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (tokens >> np.uint64(29)) ^ (tokens * np.uint64(0x165667B19E3779F9))
        pairs *= np.uint64(0x9E3779B185EBCA87)
        shift = np.uint64(64 - KEY_BITS - bits)
        self.words, self.word_at = np.unique(tokens >> shift, return_inverse=True)
        self.pairs, self.pair_at = np.unique(pairs >> shift, return_inverse=True)

    def counts(self, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each key in the texts marked in ``counted``."""
        weight = np.repeat(counted, self.sizes)
        return tuple(
            np.bincount(at, weight, len(keys)).astype(np.uint32)
            for keys, at in ((self.words, self.word_at), (self.pairs, self.pair_at))
        )


def _store_blocks(docs: DataFrame, id_col: str, text_col: str, fold: Column, block_bytes: int) -> DataFrame:
    """One row per block: block, trial, size, ids, folds, texts.  Trial texts have blocks of their own."""
    kind = docs.schema[id_col].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        held: dict[bool, list] = {False: [], True: []}
        size = {False: 0, True: 0}
        id_type = None

        def block(trial: bool) -> pa.RecordBatch:
            nonlocal made
            ids, folds, texts = zip(*held[trial])
            made += 1
            row = pa.RecordBatch.from_arrays(
                [
                    pa.array([(part << 24) + made]), pa.array([trial]), pa.array([size[trial]]),
                    pa.array([ids], pa.list_(id_type)), pa.array([folds], pa.list_(pa.int32())), pa.array([texts], pa.list_(pa.string())),
                ],
                ["block", "trial", "size", "ids", "folds", "texts"],
            )
            held[trial], size[trial] = [], 0
            return row

        for batch in batches:
            id_type = batch.column(0).type
            for values in zip(*batch.columns):
                row = tuple(v.as_py() for v in values)
                trial = row[1] == TRIAL
                held[trial].append(row)
                size[trial] += len(row[2]) + 1
                if size[trial] >= block_bytes:
                    yield block(trial)
        for trial in (False, True):
            if held[trial]:
                yield block(trial)

    rows = docs.select(F.col(id_col).alias("id"), fold.cast("int").alias("fold"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"block long, trial boolean, size long, ids array<{kind}>, folds array<int>, texts array<string>"
    return stored(rows.mapInArrow(gather, schema), "text-blocks")


def _count(blocks: DataFrame, bits: int) -> DataFrame:
    """(block, range, all, kept) counts of each block's keys over all training texts, and over those outside the trial.

    ``range`` is a hash range of words (even) or pairs (odd).  Rows with block -1
    hold the number of tokens and of distinct words of a range.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, trial, _, _, folds, texts = (c[row].as_py() for c in batch.columns)
                block = _Block(texts, bits)
                for kind, (keys, counts) in enumerate(zip((block.words, block.pairs), block.counts(np.array(folds) != TEST))):
                    edges = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(KEY_BITS))
                    filled = np.flatnonzero(np.diff(edges))
                    low = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(filled), number)), pa.array(np.full(len(filled), trial)), pa.array(2 * filled + kind),
                            pa.array([low[edges[i] : edges[i + 1]].tobytes() for i in filled], pa.binary()),
                            pa.array([counts[edges[i] : edges[i + 1]].tobytes() for i in filled], pa.binary()),
                        ],
                        ["block", "trial", "range", "keys", "counts"],
                    )

    def answer(key: tuple, asked: pa.Table) -> pa.Table:
        low = np.frombuffer(b"".join(asked["keys"].to_pylist()), np.uint8).reshape(-1, KEY_BITS // 8)
        keys = np.zeros((len(low), 8), np.uint8)
        keys[:, : KEY_BITS // 8] = low
        parts = [np.frombuffer(c, np.uint32) for c in asked["counts"].to_pylist()]
        trial = asked["trial"].to_numpy()
        distinct, at = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
        counts = np.concatenate(parts)
        sums = np.bincount(at, counts, len(distinct))
        kept = np.bincount(at, counts * ~np.repeat(trial, [len(p) for p in parts]), len(distinct))
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        every, rest = (np.split(s.astype(np.uint64)[at], cuts) for s in (sums, kept))
        total = [np.array([s.sum(), np.count_nonzero(s)], np.uint64).tobytes() for s in (sums, kept)]
        return pa.table({
            "block": pa.array([*asked["block"].to_pylist(), -1], pa.int64()),
            "range": pa.array([key[0].as_py()] * (len(parts) + 1), pa.int64()),
            "all": pa.array([*(s.tobytes() for s in every), total[0]], pa.binary()),
            "kept": pa.array([*(s.tobytes() if t else None for s, t in zip(rest, trial)), total[1]], pa.binary()),
        })

    asked = blocks.mapInArrow(ask, "block long, trial boolean, range long, keys binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(answer, "block long, range long, all binary, kept binary")
    return stored(answers, "ngram-counts")


def _totals(answers: DataFrame, column: str) -> Totals:
    """Number of tokens and of distinct words."""
    rows = answers.where("block = -1 and range % 2 = 0").select(column).toArrow()[column].to_pylist()
    return Totals(*(int(n) for n in np.sum([np.frombuffer(r, np.uint64) for r in rows], axis=0))) if rows else Totals(0, 0)


def _estimates(block: _Block, counts: list[np.ndarray], totals: Totals) -> tuple[np.ndarray, ...]:
    """For each token: its count, its context's count, and the bigram, unigram and equal-share estimates."""
    words, pairs = counts[0][block.word_at].astype(float), counts[1][block.pair_at].astype(float)
    context = np.roll(words, 1)
    return words, context, pairs / np.maximum(context, 1), words / max(totals.tokens, 1), 1 / (totals.words + 1)


def _joined(blocks: DataFrame, answers: DataFrame, column: str) -> DataFrame:
    by_block = answers.where(F.col("block") >= 0).groupBy("block").agg(F.array_sort(F.collect_list(F.struct("range", column))).alias("answers"))
    return blocks.join(by_block, "block").select("ids", "folds", "texts", F.col(f"answers.{column}").alias("counts"), F.col("answers.range").alias("ranges"))


def _read_counts(ranges: list[int], counts: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(c for r, c in zip(ranges, counts) if r % 2 == kind), np.uint64) for kind in (0, 1)]


def _seen(context: np.ndarray) -> np.ndarray:
    """Frequency bucket of a context: 0 when unseen, one more with each doubling."""
    return np.frexp(context)[1]


def learn_weights(cells: np.ndarray, numbers: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Mixture weights (bigram, unigram, equal share) of each context-frequency bucket.

    Row i of ``cells`` holds a bucket and the bigram and unigram estimates relative
    to the equal share; ``numbers[i]`` counts the held-out tokens there.
    """
    bucket = cells[:, 0].astype(int)
    estimates = np.column_stack([cells[:, 1:], np.ones(len(cells))])
    weights = np.tile([0.3, 0.6, 0.1], (64, 1))
    weights[0] = [0.0, 0.9, 0.1]
    for _ in range(rounds):
        part = weights[bucket] * estimates
        part *= (numbers / part.sum(axis=1))[:, None]
        # One pseudo-token on the equal share keeps every word possible.
        sums = np.column_stack([np.bincount(bucket, p, 64) for p in part.T]) + np.array([0.0, 0.9, 0.1])
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _fit(blocks: DataFrame, answers: DataFrame, bits: int) -> np.ndarray:
    totals = _totals(answers, "kept")
    none = -999

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, _, texts, counts, ranges = (c[row].as_py() for c in batch.columns)
                block = _Block(texts, bits)
                _, context, pair, word, equal = _estimates(block, _read_counts(ranges, counts), totals)
                step = lambda p: np.where(p > 0, np.rint(STEPS * np.log2(np.maximum(p, 1e-300) / equal)), none).astype(np.int64)
                cells, n = np.unique(np.stack([_seen(context), step(pair), step(word)]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, cells), pa.array(n)], ["seen", "pair", "word", "n"])

    trial = _joined(blocks.where("trial"), answers.where("kept is not null"), "kept")
    found = trial.mapInArrow(bins, "seen long, pair long, word long, n long").groupBy("seen", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    ratio = lambda steps: np.where(steps == none, 0.0, 2.0 ** (steps / STEPS))
    cells = np.column_stack([found["seen"], ratio(found["pair"].to_numpy()), ratio(found["word"].to_numpy())]).astype(float)
    return learn_weights(cells, found["n"].to_numpy(float))


def score_texts(docs: DataFrame, fold: Column, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8 << 20) -> DataFrame:
    """Log probability (base 10) of every text of ``docs``.

    ``fold`` is 0 for texts that the model must not learn from, 1 for training
    texts and 2 for those training texts that also serve to learn the mixture
    weights.  Returns id_col, fold, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (unigrams with 0.1 added to each count) and score.
    Null and empty texts are just their end.  Repeated rows count and are scored
    as often as they occur.  For corpora of many terabytes raise ``block_bytes``: the
    number of count requests grows with the square of the number of blocks.
    """
    blocks = _store_blocks(docs, id_col, text_col, fold, block_bytes)
    size = blocks.agg(F.sum("size")).first()[0] or 0
    bits = max(1, (size // block_bytes).bit_length())
    answers = _count(blocks, bits)
    weights = docs.sparkSession.sparkContext.broadcast(_fit(blocks, answers, bits))
    totals = _totals(answers, "all")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts, counts, ranges = (batch.column(c)[row].as_py() for c in (2, 3, 4))
                block = _Block(texts, bits)
                words, context, pair, word, equal = _estimates(block, _read_counts(ranges, counts), totals)
                mixed = weights.value[_seen(context)]
                base = np.log10((words + 0.1) / (totals.tokens + 0.1 * (totals.words + 1)))
                chance = np.log10(mixed[:, 0] * pair + mixed[:, 1] * word + mixed[:, 2] * equal)
                starts = np.cumsum(block.sizes) - block.sizes
                sums = [np.add.reduceat(x, starts) for x in ((words > 0).astype(np.int64), base, chance)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[row].values, batch.column(1)[row].values, pa.array(block.sizes.astype(np.int64)), pa.array(sums[0]),
                        pa.array(np.full(len(texts), totals.tokens)), pa.array(sums[1]), pa.array(sums[2]),
                    ],
                    ["id", "fold", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, fold int, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _joined(blocks, answers, "all").mapInArrow(score, schema).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of them is held out and a ninth of the rest tunes the mixture."""
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10, F.lit(2))
    fold = F.when(part == 0, TEST).when(part == 1, TRIAL).otherwise(TRAIN)
    found = score_texts(read(spark, data_dir, "documents"), fold)
    return found.select(
        "doc_id", (F.col("fold") == TEST).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
