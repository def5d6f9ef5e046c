"""Texts as numpy arrays of letters and word hashes, without a Python loop over characters.

A word is a run of letters and digits; case is ignored. All arrays keep one
entry per code point of the text, so positions stay those of the original.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that mixes low bits into high ones
BASE = np.uint64(0x100000001B3)  # base of the polynomial hash over letters


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case form, and whether it belongs to a word."""
    chars = [chr(i) for i in range(0x110000)]
    lower = np.array([ord(low) if len(low := c.lower()) == 1 else i for i, c in enumerate(chars)], np.uint32)
    return lower, np.array([c.isalnum() for c in chars])


def letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of ``text``, and which of them belong to words."""
    lower, word = _tables()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return lower[codes], word[codes]


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes so that all their bits depend on all input bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * SPREAD
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order."""
    codes, inside = letters(text)
    codes = codes[inside].astype(np.uint64)
    if not len(codes):
        return np.empty(0, np.uint64)
    at = np.flatnonzero(inside)
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    lengths = np.diff(starts, append=len(codes))
    offsets = np.arange(len(codes)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(codes * powers(int(lengths.max()))[offsets], starts))


def shingles(text: str, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * SPREAD + words[i : len(words) - size + 1 + i]
    return np.unique(mix(runs))
