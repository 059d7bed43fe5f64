"""Word shingles of a text as sorted sets of 64-bit hashes, computed with whole-array operations.

Words end at ASCII white space; A to Z are lower-cased. Two different
shingles share a hash with a chance of 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

PIECE = 1 << 20
FACTOR = 0x9E3779B97F4A7C15 | 1

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(b" \t\n\r\x0b\x0c")] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


LETTER = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))
LETTER[ord("A") : ord("Z") + 1] = LETTER[ord("a") : ord("z") + 1]


@cache
def powers(factor: int, count: int) -> np.ndarray:
    made = np.full(count, factor, np.uint64)
    made[0] = 1
    return np.cumprod(made)


def pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts of about ``PIECE`` bytes, cut at white space."""
    start = 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[start:end]
        start = end


def word_hashes(text: bytes) -> np.ndarray:
    found = []
    for piece in pieces(text):
        codes = np.frombuffer(piece, np.uint8)
        borders = np.flatnonzero(np.diff(~IS_SPACE[codes], prepend=False, append=False))
        starts, ends = borders[::2], borders[1::2]
        size = 1 << max(12, len(codes).bit_length())
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(LETTER[codes] * powers(FACTOR, size)[: len(codes)], out=sums[1:])
        back = powers(pow(FACTOR, -1, 1 << 64), size)
        found.append(mixed((sums[ends] - sums[starts]) * back[starts]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; a shorter text is one run as a whole."""
    if not len(words):
        return words
    width = min(width, len(words))
    made = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        made = mixed(made * np.uint64(FACTOR) + words[k : len(words) - width + 1 + k])
    return made
