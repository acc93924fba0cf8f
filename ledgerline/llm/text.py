"""Words and shingles of a text, shared by the operators that compare texts."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multiplier that chains word hashes into a shingle hash.
_CHAIN = np.uint64(0x9E3779B97F4A7C15)


def lowered_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space (tab to carriage return, and space), with only A-Z lower-cased.

    A null or blank text has no words.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, in order; empty when there are fewer words."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    count = len(hashes) - size + 1
    out = hashes[:count].copy()
    for k in range(1, size):
        out *= _CHAIN
        out += hashes[k : k + count]
    out ^= out >> np.uint64(32)
    out *= _CHAIN
    return out ^ (out >> np.uint64(29))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a text.

    A text with fewer words counts as one shingle; a text without words has none.
    """
    hashes = word_hashes(lowered_words(text))
    if not len(hashes):
        return hashes
    return np.unique(window_hashes(hashes, min(size, len(hashes))))
