"""Words of many texts at once as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space and the control characters 9 to 13.
Hashing works on the bytes of a whole chunk of texts, without a Python object
per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64, kept for later calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 20), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values."""
    h = h + np.uint64((seed * _BASE + 0x2545F4914F6CDD1D) & (2**64 - 1))
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class Words(NamedTuple):
    buffer: bytes  # the texts, each followed by a space
    starts: np.ndarray  # of each word in the buffer
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # index of each text's first word; one more at the end


def scan_words(texts: list[bytes]) -> Words:
    """All words of ``texts``, hashed with A-Z taken as a-z."""
    buffer = b" ".join([*texts, b""])
    codes = np.frombuffer(buffer, np.uint8)
    n = len(codes)
    edges = np.flatnonzero(np.diff(_IS_SPACE[codes], prepend=True, append=True))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER_CODES[codes] * _power_table(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts])
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(buffer, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``width``-word shingles of each text: all values in text order, and the bounds of each text's.

    A text with fewer words has its whole sequence as the one shingle; one without words has none.
    """
    words = scan_words(texts)
    h, sets = words.hashes, []
    rolled = np.zeros(max(len(h) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = mix(rolled + h[k : k + len(rolled)], k + 1)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            s = np.sort(rolled[a : b - width + 1])
            sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            value = np.zeros(1, np.uint64)
            for k in range(a, b):
                value = mix(value + h[k], k - a + 1)
            sets.append(mix(value, 99))
        else:
            sets.append(np.zeros(0, np.uint64))
    bounds = np.cumsum([0, *map(len, sets)])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), bounds
