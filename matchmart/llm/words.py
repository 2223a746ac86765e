"""Words of a text and fingerprints of word sequences, for use inside tasks.

A word is a maximal run of characters other than ASCII white space (space and
U+0009 to U+000D), which is exactly how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SPACE = re.compile(rb"[ \t-\r]")
IS_SPACE = np.isin(np.arange(256), list(SPACES))
# Long texts are worked on in pieces of about this many bytes, cut between words.
PIECE = 1 << 20
# Hashing takes some 40 bytes of memory for each byte, so its pieces are smaller.
HASHED_PIECE = 1 << 17

# Random 64-bit values per byte, and the odd multipliers of the polynomials
# over the bytes of a word and over the words of a run (modulo 2**64).
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
BYTE_STEP = np.uint64(0xD1342543DE82EF95)
WORD_STEP = np.uint64(0x9E3779B97F4A7C15)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; NULL becomes empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def pieces(text: bytes, size: int = PIECE) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes, cut between words."""
    start = 0
    while len(text) - start > size and (gap := SPACE.search(text, start + size)):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def _hash_piece(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text, np.uint8)
    gap = np.ones(len(codes) + 2, bool)
    gap[1:-1] = IS_SPACE[codes]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    letters = codes[~gap[1:-1]]
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), BYTE_STEP))
    hashes = np.add.reduceat(BYTE_VALUES[letters] * powers[place], starts)
    hashes ^= hashes >> np.uint64(32)
    hashes *= BYTE_STEP
    hashes ^= hashes >> np.uint64(29)
    return hashes


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word of a UTF-8 text, the same in every process."""
    return np.concatenate([_hash_piece(piece) for piece in pieces(text, HASHED_PIECE)])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive words, by first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    runs = hashes[:count].copy()
    for offset in range(1, length):
        runs *= WORD_STEP
        runs += hashes[offset : offset + count]
    return runs


def covered(starts: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a ``window``-word run from ``starts``."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return np.cumsum(steps[:-1]) > 0
