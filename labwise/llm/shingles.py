"""Hashed word shingles of whole texts, computed for many documents at a time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: ASCII white space; every other byte belongs to a word.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Longest stretch of text hashed at once; the tables of powers are as long.
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and the powers of an odd base and of its inverse."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    powers = [np.cumprod(np.full(_BLOCK + 1, b), dtype=np.uint64) for b in (_BASE, inverse)]
    return mix(np.arange(1, 257, dtype=np.uint64) * _BASE), *powers


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, with A-Z in lower case."""
    data = (text or "").encode("utf-8", "replace").lower() + b" "
    found, at = [], 0
    while at < len(data):
        end = len(data)
        if end - at > _BLOCK:  # cut behind a word; only a word longer than a block is cut itself
            end = max(data.rfind(c, at, at + _BLOCK) for c in b" \n\t\r\v\f") + 1 or at + _BLOCK
        found.append(_block_hashes(np.frombuffer(data, np.uint8, end - at, at)))
        at = end
    return found[0] if len(found) == 1 else np.concatenate(found)


def _block_hashes(data: np.ndarray) -> np.ndarray:
    value, power, inverse = _tables()
    space = np.concatenate(([True], SPACES[data], [True]))
    edge = np.flatnonzero(space[1:] != space[:-1])
    start, end = edge[::2], edge[1::2]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value[data] * power[: len(data)], dtype=np.uint64)))
    return mix((total[end] - total[start]) * inverse[start])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` consecutive words, as sorted hashes.

    A shorter text has its whole sequence of words as one shingle; one without words has none.
    """
    w = word_hashes(text)
    if not len(w):
        return w
    n = min(words, len(w))
    rows = len(w) - n + 1
    h = np.full(rows, np.uint64(n))
    for k in range(n):
        h = mix(h * _BASE + w[k : k + rows])
    return np.unique(h)
