"""Words and word shingles as 64-bit hashes, computed for many texts at once.

A word is a maximal run of bytes that are not ASCII white space (space and
the control characters 9 to 13).  Words are hashed straight from the UTF-8
bytes: a prefix sum of byte codes times powers of an odd base gives every
word's polynomial hash without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the base and of its inverse, grown to the longest chunk seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, factor in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def hash_words(texts: list[bytes], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (one more entry closes the last)."""
    buf = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = _SPACE[buf]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    up, down = _Powers.upto(len(buf))
    sums = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[buf] * up, out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    limits = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=limits[1:])
    return words, np.searchsorted(starts, limits)


def windows(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, factor = np.full(n, width, dtype=np.uint64), np.uint64(1)
    for k in range(width):
        total += words[k : n + k] * factor
        factor = np.uint64((int(factor) * int(_STEP)) & 0xFFFFFFFFFFFFFFFF)
    return mix(total)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for the few thousand of a text, sorting beats the hash table of ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(texts: list[bytes], fold_case: bool = True) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted.

    A text with fewer words than a shingle has its whole word sequence as
    its only shingle; a text without words has the empty set.
    """
    words, first = hash_words(texts, fold_case)
    runs = windows(words)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(_distinct(runs[a : b - SHINGLE_WORDS + 1]))
        else:
            sets.append(windows(words[a:b], b - a) if b > a else runs[:0])
    return sets


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", size_limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of Arrow batches with about ``size_limit`` bytes of text each; null texts become empty."""
    for batch in batches:
        texts = [t.encode() if t else b"" for t in batch.column(text).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts, 1):
            size += len(t)
            if size >= size_limit or i == len(texts):
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
