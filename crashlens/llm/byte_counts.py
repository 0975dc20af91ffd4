"""Counts of words, distinct words, capitals, code points and symbols in one pass over UTF-8 bytes.

A finite-state transducer reads each byte's class and is either between words or
inside one; its tables say what every step counts.  The next state depends on the
last byte alone, so all bytes of a block take their steps at once.  Each word found is put into
an open-addressing hash table by a hash of its bytes, and is only taken for a known
word after their bytes were compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"

#: Byte classes: white space, capital, symbol, start of any other code point, byte that continues one.
SPACE, CAPITAL, SYMBOL, OTHER, TAIL = range(5)
#: States: between words, inside a word.
BETWEEN, INSIDE = range(2)
#: What a step may count, as bits: a word begins, a word ended, a capital, a symbol, a code point.
BEGINS, ENDED, IS_CAPITAL, IS_SYMBOL, IS_POINT = 1, 2, 4, 8, 16

CLASS = np.full(256, OTHER, np.uint8)
CLASS[0x80:0xC0] = TAIL
CLASS[ord("A") : ord("Z") + 1] = CAPITAL
CLASS[list(SPACES)] = SPACE
CLASS[list(SYMBOLS)] = SYMBOL

NEXT = np.array([BETWEEN, INSIDE, INSIDE, INSIDE, INSIDE], np.uint8)
COUNTS = np.array(
    [
        [IS_POINT, BEGINS | IS_CAPITAL | IS_POINT, BEGINS | IS_SYMBOL | IS_POINT, BEGINS | IS_POINT, BEGINS],
        [ENDED | IS_POINT, IS_CAPITAL | IS_POINT, IS_SYMBOL | IS_POINT, IS_POINT, 0],
    ],
    np.uint8,
)

#: Bytes that are stepped through at once.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Masks of the first 0 to 8 bytes of a little-endian number.
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Counts(NamedTuple):
    """One entry per text in each array."""

    words: np.ndarray
    distinct_words: np.ndarray
    capitals: np.ndarray
    code_points: np.ndarray
    symbols: np.ndarray


class _Words(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    hash: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _blocks(data: bytes) -> Iterator[tuple[int, int]]:
    """Stretches of about ``BLOCK`` bytes, each ending behind a space."""
    start = 0
    while start < len(data):
        end = data.rfind(b" ", start, start + BLOCK) + 1 or data.index(b" ", start) + 1
        yield start, end
        start = end


def count_texts(texts: Iterable[bytes]) -> Counts:
    """What every text counts.  Words are runs of bytes other than ASCII white space; case matters."""
    texts = list(texts)
    # A space behind each text brings the transducer back to its first state.
    data = b" ".join([*texts, b""])
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    totals = {bit: np.zeros(len(texts), np.int64) for bit in (BEGINS, IS_CAPITAL, IS_SYMBOL, IS_POINT)}
    raw, found = np.frombuffer(data, np.uint8), []
    powers = inverses = _powers(1, 0)
    for a, b in _blocks(data):
        if len(powers) <= b - a:
            powers, inverses = _powers(BASE, max(b - a, BLOCK)), _powers(BASE_INVERSE, max(b - a, BLOCK))
        kinds = CLASS[raw[a:b]]
        states = np.concatenate([[BETWEEN], NEXT[kinds[:-1]]])
        steps = COUNTS[states, kinds]
        first, last = np.searchsorted(ends, [a, b - 1], side="right")
        starts = np.concatenate([[0], ends[first:last] - a])
        for bit, total in totals.items():
            total[first : last + 1] += np.add.reduceat((steps & bit) != 0, starts, dtype=np.int64)
        start, end = np.flatnonzero(steps & BEGINS), np.flatnonzero(steps & ENDED)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum((raw[a:b] + np.uint64(1)) * powers[: b - a], out=sums[1:])
        hashes = (sums[end] - sums[start]) * inverses[start]
        found.append((np.searchsorted(ends, start + a, side="right"), start + a, end - start, hashes))
    words = _Words(*map(np.concatenate, zip(*found))) if found else _Words(*(np.zeros(0, np.int64) for _ in range(4)))
    distinct = np.bincount(words.text[_first_of_each(data + bytes(8), words)], minlength=len(texts))
    return Counts(totals[BEGINS], distinct, totals[IS_CAPITAL], totals[IS_POINT] - 1, totals[IS_SYMBOL])


def _first_of_each(data: bytes, words: _Words) -> np.ndarray:
    """One word of each group of words that are equal and stand in the same text; ``data`` has eight bytes to spare."""
    bits = max(1, (2 * len(words.text)).bit_length())
    mixed = (words.hash ^ (words.hash >> np.uint64(29)) ^ (words.text.astype(np.uint64) << np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    slot = (mixed >> np.uint64(64 - bits)).astype(np.int64)
    table = np.full(1 << bits, -1, np.int64)
    waiting = np.arange(len(words.text))
    while len(waiting):
        at = slot[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]
        waiting = waiting[~_equal(data, words, waiting, table[at])]
        slot[waiting] = (slot[waiting] + 1) & (len(table) - 1)
    return table[table >= 0]


def _equal(data: bytes, words: _Words, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b`` stand in the same text and have the same bytes."""
    same = (words.hash[a] == words.hash[b]) & (words.text[a] == words.text[b]) & (words.size[a] == words.size[b])
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    open_, done = np.flatnonzero(same & (a != b)), 0
    while len(open_) and done < 32:
        size, x, y = words.size[a[open_]], words.start[a[open_]] + done, words.start[b[open_]] + done
        equal = (eights[x] ^ eights[y]) & LOW_BYTES[np.minimum(size - done, 8)] == 0
        same[open_[~equal]] = False
        done += 8
        open_ = open_[equal & (size > done)]
    for i in open_:
        x, y, size = words.start[a[i]], words.start[b[i]], words.size[a[i]]
        same[i] = data[x : x + size] == data[y : y + size]
    return same
