"""Hashes of whole texts' words, for numpy.

Words are maximal runs of bytes other than space and the control characters 9
to 13, with A-Z lower-cased. A batch of texts is hashed at once: prefix sums of
a polynomial over its bytes give every word's hash as one difference.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: bytes hashed at once, to bound memory; a longer text is one block
BLOCK_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 ** 64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _hash(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    size = 1 << max(len(data), BLOCK_BYTES).bit_length()
    powers, inverse = _powers(size)
    space = _SPACE[data]
    turns = np.flatnonzero(np.diff(space, prepend=True))  # a word begins, ends, begins, ...
    begin, end = turns[::2], turns[1::2]
    sums = np.cumsum(_VALUES[_LOWER[data]] * powers[:len(data)])
    before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
    hashes = mix((sums[end - 1] - before) * inverse[begin])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.searchsorted(begin, text_ends)


def word_hashes(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of consecutive texts: the first one's position, the hashes of all
    their words, and where each text's words end. Null counts as empty."""
    first, held, size = 0, [], 0
    for i, t in enumerate(texts):
        b = t.encode("utf-8", "surrogatepass") if t else b""
        if held and size + len(b) > BLOCK_BYTES:
            yield first, *_hash(held)
            first, held, size = i, [], 0
        held.append(b)
        size += len(b) + 1
    if held:
        yield first, *_hash(held)


def each_text(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of every text, in order."""
    for _, hashes, ends in word_hashes(texts):
        start = 0
        for end in ends:
            yield hashes[start:end]
            start = end


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words. Fewer words make one
    run of them all; no words make none."""
    if not len(words):
        return np.empty(0, np.uint64)
    n = min(size, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs = mix(runs * np.uint64(_BASE) + words[i:i + len(runs)])
    return np.unique(runs)
