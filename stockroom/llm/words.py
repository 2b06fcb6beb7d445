"""Words of a text as 64-bit hashes, and hashes of word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

# Words remembered by one Python worker.
CACHED_WORDS = 250_000


class WordHashes(dict):
    """Hashes of byte words, remembered for the most recent ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def lower_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` items; the whole sequence as one run if it is shorter."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    mixed = np.ones(len(hashes) - size + 1, dtype=np.uint64)
    for at in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(mixed)]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))
