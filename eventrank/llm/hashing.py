"""Hashes of words and runs of words, for many texts at once in NumPy."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = 0x9E3779B97F4A7C15
MIX = 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit of ``x`` over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(MIX)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(MIX)
    return x ^ (x >> np.uint64(32))


def word_edges(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``data`` start and end; it holds words and spaces only."""
    inside = (np.frombuffer(data, np.uint8) != 0x20).view(np.int8)
    edges = np.diff(inside, prepend=np.int8(0), append=np.int8(0))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash for each word of ``data``, which holds words and spaces only.

    Sums over all letters up to a place give the sum over a word as a difference, which
    the inverse of the base's power at the word's start makes the same wherever it stands.
    """
    starts, ends = word_edges(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    letters = np.frombuffer(data, np.uint8).astype(np.uint64)
    letters += np.uint64(1)
    letters *= _powers(BASE, len(data))
    np.cumsum(letters, out=sums[1:])
    inverse = _powers(pow(BASE, -1, 1 << 64), len(data))
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(words: np.ndarray, gram: int) -> np.ndarray:
    """A hash for each run of ``gram`` words."""
    n = len(words) - gram + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(gram):
        out = out * np.uint64(BASE) + words[i : i + n]
    return mixed(out)
