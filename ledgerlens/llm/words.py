"""Texts as arrays of word hashes, the form in which tasks compare long texts quickly."""

from __future__ import annotations

import re

import numpy as np
import xxhash

NOT_WORD = re.compile(r"[\W_]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED_WORDS = 150_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def plain(word: str) -> str:
    """A word without case and punctuation."""
    return NOT_WORD.sub("", word).lower()


def hash_word(word: str) -> int:
    """A 64-bit hash that is the same in every process; 0 only for an empty word."""
    return (xxhash.xxh64_intdigest(word.encode()) or 1) if word else 0


class WordHashes(dict):
    """Hash of each word as typed, worked out once; bounded in size, which changes no result."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = found = hash_word(plain(word))
        return found

    def of(self, text: str) -> np.ndarray:
        """Hashes of the words of a text; pieces without letters or digits are left out."""
        typed = text.split()
        hashes = np.fromiter(map(self.__getitem__, typed), np.uint64, len(typed))
        return hashes[hashes != 0]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * MULTIPLIER + hashes[k:k + n]
    return mix(total)
