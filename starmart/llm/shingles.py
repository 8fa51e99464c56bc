"""Hashed word shingles of texts, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_powers = np.ones(1, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of MurmurHash3)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers_to(count: int) -> np.ndarray:
    """The first powers of _BASE modulo 2^64; the longest table so far is kept."""
    global _powers
    if len(_powers) < count:
        steps = np.full(1 << (count - 1).bit_length(), _BASE)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:count]


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of a text's words in order, A-Z taken as a-z; words end at ASCII white space."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACES[data], [True]))))
    starts, ends = edges[::2], edges[1::2]
    # Sum of (byte value x BASE^(distance to the word's end)), as differences of one running sum.
    powers = _powers_to(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[len(data) - 1::-1][:len(data)], dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * _inverse_powers(len(data) - ends))


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_inverses = np.ones(1, np.uint64)


def _inverse_powers(exponents: np.ndarray) -> np.ndarray:
    global _inverses
    top = int(exponents.max(initial=0)) + 1
    if len(_inverses) < top:
        steps = np.full(1 << (top - 1).bit_length(), _INVERSE)
        steps[0] = 1
        _inverses = np.multiply.accumulate(steps)
    return _inverses[exponents]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run as a whole."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * _BASE + hashes[i:len(runs) + i]
    return np.unique(mixed(runs + np.uint64(size)))
