"""Word and shingle hashes of whole batches of texts, computed with numpy on their UTF-8 bytes.

A word is a run of bytes outside space and ``\\t \\n \\v \\f \\r``; A-Z count as a-z unless told apart.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.Generator(np.random.PCG64(20240325))
_CASED = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _CASED.copy()
_FOLDED[65:91] = _CASED[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BLOCK = 1 << 20
SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK + 1), _powers(_INVERSE, _BLOCK + 1)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def word_hashes(data: np.ndarray, cased: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, start and end byte of every word of ``data`` (uint8).

    A word's hash is a polynomial in its bytes: the difference of two running
    sums, shifted back to power 0. Texts beyond one block of powers are hashed
    word by word, with the same result.
    """
    values = _CASED if cased else _FOLDED
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    if len(data) <= _BLOCK:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _UP[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _DOWN[starts]), starts, ends
    parts, first = [], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, "right")))
        piece = data[starts[first] : ends[last - 1]]
        if len(piece) <= _BLOCK:
            parts.append(word_hashes(piece, cased)[0])
        else:
            total = 0
            for at in range(0, len(piece), _BLOCK):
                part = piece[at : at + _BLOCK]
                total += int((values[part] * _UP[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at, 2**64)
            parts.append(mix(np.array([total % 2**64], np.uint64)))
        first = last
    return np.concatenate(parts), starts, ends


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles; fewer words form one shingle, none an empty set."""
    if not text:
        return np.zeros(0, np.uint64)
    words = word_hashes(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8))[0]
    return shingles_of(words)


def shingles_of(words: np.ndarray) -> np.ndarray:
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = mix(total + words[k : k + n])
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())
