"""Texts as arrays of word hashes, and hashes of neighbouring words."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from learnview.llm.tokens import _Remembered

_WORD = re.compile(r"\w+")
_hash_of = _Remembered(lambda word: xxhash.xxh64_intdigest(word))
_MULTIPLIER, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-cased words (letters, digits, underscores) of a text."""
    _hash_of.trim()
    return np.array(list(map(_hash_of.__getitem__, _WORD.findall((text or "").lower()))), np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from every position that has as many."""
    n = max(len(words) - size + 1, 0)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = (h + words[i : i + n]) * _MULTIPLIER
        h ^= h >> _SHIFT
    return h
