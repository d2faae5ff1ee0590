"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

SHINGLE_WORDS = 5
# Distinct words whose hashes are remembered before the memory starts anew.
REMEMBERED = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


class Shingler:
    """Turns texts into shingle sets. Words are parted by ASCII white space; only A-Z are lower-cased."""

    def __init__(self, words: int = SHINGLE_WORDS) -> None:
        self._words = words
        self._hashes = _WordHashes()

    def shingles(self, text: str | None) -> np.ndarray:
        """Hashes of the distinct shingles; of all words as one if they are fewer; none without words."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, dtype=np.uint64)
        if len(self._hashes) > REMEMBERED:
            self._hashes.clear()
        n = min(self._words, len(words))
        h = np.fromiter(map(self._hashes.__getitem__, words), dtype=np.uint64, count=len(words))
        mixed = np.full(len(words) - n + 1, n, dtype=np.uint64)
        for i in range(n):
            mixed = (mixed ^ h[i : len(h) - n + 1 + i]) * _STEP
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key that equal sets share."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
