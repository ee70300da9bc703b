"""Hashed word shingles of a text, computed with numpy."""

from __future__ import annotations

import hashlib

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20))
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number over 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word; words end at ASCII white space, A-Z count as a-z."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    space = _IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    data, space = data[starts[0]:], space[starts[0]:]
    starts = starts - starts[0]
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()) + 1, _STEP))
    values = np.where(space, np.uint64(0), _BYTES[data] * powers[place])
    return mix(np.add.reduceat(values, starts))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The sorted hashes of the text's distinct shingles of so many words. A
    shorter text has one shingle, all of it; one without words has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, np.uint64(width))
    for k in range(width):
        total = total * _STEP + hashes[k:k + len(total)]
    return np.unique(mix(total))


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
