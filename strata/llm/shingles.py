"""Hashed word shingles of whole texts, and their minima under many hash functions."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
WORDS_AT_ONCE = 1 << 16  # bounds the memory that a long text takes
_MIX = np.uint64(0x9E3779B97F4A7C15)


# A random number for every byte; white space counts nothing.
_BYTE = np.random.default_rng(5).integers(1, 1 << 64, 256, np.uint64)
_BYTE[[9, 10, 11, 12, 13, 32]] = 0


@lru_cache(maxsize=4)
def _place_factors(longest: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(longest, _MIX))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word; words are split at ASCII white space, A-Z count as a-z."""
    letters = np.frombuffer((text or "").encode().lower(), np.uint8)
    filled = np.concatenate([[False], _BYTE[letters] != 0])
    starts = np.flatnonzero(filled[1:] & ~filled[:-1])
    out = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), WORDS_AT_ONCE):
        first = starts[at : at + WORDS_AT_ONCE]
        end = starts[at + WORDS_AT_ONCE] if at + WORDS_AT_ONCE < len(starts) else len(letters)
        lengths = np.diff(first, append=end)
        places = np.arange(first[0], end) - np.repeat(first, lengths)
        factors = _place_factors(1 << int(lengths.max()).bit_length())
        out[at : at + WORDS_AT_ONCE] = np.add.reduceat(_BYTE[letters[first[0] : end]] * factors[places], first - first[0])
    return (out ^ (out >> np.uint64(32))) * _MIX


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, by its first word; all words as one run if there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(29))) * _MIX + words[i : i + count]
    return out ^ (out >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingles; fewer than five words give one shingle, no words none."""
    return np.unique(rolling(word_hashes(text), SHINGLE_WORDS))


class MinHash:
    """Minima of shingle sets under ``count`` hash functions."""

    def __init__(self, count: int, seed: int = 8) -> None:
        random = np.random.default_rng(seed)
        self.flip = random.integers(0, 1 << 32, (count, 1), np.uint32)
        self.factor = random.integers(0, 1 << 32, (count, 1), np.uint32) | np.uint32(1)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        parts = [
            ((short[at : at + 8192] ^ self.flip) * self.factor).min(axis=1) for at in range(0, len(short), 8192)
        ]
        return np.minimum.reduce(parts)


def band_keys(minima: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of equally many minima; keys of different bands differ."""
    rows = minima.reshape(bands, -1).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        keys = (keys ^ (keys >> np.uint64(29))) * _MIX + column
    return ((keys ^ (keys >> np.uint64(32))) * _MIX).view(np.int64)


def stretch_minima(shingles: np.ndarray, size: int, minhash: MinHash) -> np.ndarray:
    """Places of the minima of every run of ``size`` shingles, for all hash functions together.

    Runs that overlap mostly share their minimum, so there are few. Of equal
    shingles in a run the first one counts.
    """
    short, places = (shingles >> np.uint64(32)).astype(np.uint32), np.arange(len(shingles), dtype=np.uint64)
    found = []
    for flip, factor in zip(minhash.flip, minhash.factor, strict=True):
        least, covered = ((short ^ flip) * factor).astype(np.uint64) << np.uint64(32) | places, 1
        while covered < size:
            step = min(covered, size - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        found.append(least[np.diff(least, prepend=~least[:1]) != 0] & np.uint64(0xFFFFFFFF))
    return np.unique(np.concatenate(found)).astype(np.int64)


def paired_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit key for each shingle together with another; their order counts."""
    mixed = (first ^ (first >> np.uint64(29))) * _MIX + second
    return ((mixed ^ (mixed >> np.uint64(32))) * _MIX).view(np.int64)
