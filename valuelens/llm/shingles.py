"""Word shingles as sorted 64-bit hashes, their min-hashes and their bitmaps.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text's set holds its distinct five-word shingles. A shorter text has one
shingle, its whole word sequence; a text without words has an empty set.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

WIDTH = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of `width` consecutive words."""
    out = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        out = out * _STEP + words[k:k + len(out)]
    return mix(out)


def shingle_set(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The distinct shingles of a word sequence, sorted."""
    if len(words) < width:
        return window_hashes(words, len(words)) + np.uint64(len(words)) if len(words) else words
    return np.unique(window_hashes(words, width))


#: One odd multiplier for each min-hash. A constant, as a cached function would not be
#: shipped to workers with its code.
_MULTIPLIERS = mix(np.arange(1, 1025, dtype=np.uint64) * _STEP) | np.uint64(1)


def band_keys(items: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band: the hash of `rows` min-hashes of a non-empty set."""
    n = bands * rows
    turn = _MULTIPLIERS[:n]
    low = np.full(n, np.iinfo(np.uint64).max)
    for at in range(0, len(items), 4096):  # so that long texts need little memory
        part = items[at:at + 4096, None] * turn
        np.minimum(low, (part ^ (part >> np.uint64(29))).min(axis=0), out=low)
    keys = np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        keys = keys * _STEP + low.reshape(bands, rows)[:, k]
    return mix(keys)


def bitmap(items: np.ndarray) -> bytes:
    """Parity bitmap of a set, at least four bits for each element.

    An element flips one bit, so two sets differ in at least as many elements
    as their bitmaps differ in bits.
    """
    bits = 64
    while bits < 4 * len(items):
        bits *= 2
    odd = np.bincount((items & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def tune_bands(similarity: float, miss: float, most: int) -> tuple[int, int]:
    """(bands, rows): the most rows a band for which `most` bands or fewer lose a
    pair of this similarity with a probability of at most `miss`."""
    best = (most, 1)
    for rows in range(1, 12):
        bands = int(np.ceil(np.log(miss) / np.log1p(-similarity ** rows)))
        if bands <= most:
            best = (bands, rows)
    return best
