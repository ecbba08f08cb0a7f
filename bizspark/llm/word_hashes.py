"""Hashes of the words of a text, all at once and in bounded memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

#: ASCII white space separates words.
_WHITE = re.compile(rb"[\x20\x09-\x0D]")
_IS_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Text that is hashed at a time; a piece ends between two words.
PIECE_BYTES = 1 << 20
_RANDOM = np.random.default_rng(20)
#: A number for each byte and for each place in a word, the same in every task.
_OF_BYTE = np.where(_IS_WHITE, 0, _RANDOM.integers(1, 1 << 64, 256, np.uint64)).astype(np.uint64)
_OF_PLACE = _RANDOM.integers(0, 1 << 63, 1 << 14, np.uint64) * np.uint64(2) + np.uint64(1)


def _pieces(data: bytes) -> Iterator[tuple[int, bytes]]:
    start = 0
    while len(data) - start > PIECE_BYTES:
        white = _WHITE.search(data, start + PIECE_BYTES)
        if not white:
            break
        yield start, data[start:white.start()]
        start = white.start()
    yield start, data[start:]


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, start and end (in bytes) of every word of ``data``."""
    found = []
    for offset, piece in _pieces(data):
        codes = np.frombuffer(piece, np.uint8)
        border = np.diff(np.concatenate(([True], _IS_WHITE[codes], [True])).astype(np.int8))
        starts, ends = np.flatnonzero(border < 0), np.flatnonzero(border > 0)
        if not len(starts):
            continue
        place = np.arange(starts[0], len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
        terms = _OF_BYTE[codes[starts[0]:]] * _OF_PLACE[place & len(_OF_PLACE) - 1]
        found.append((np.add.reduceat(terms, starts - starts[0]), starts + offset, ends + offset))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row."""
    mixed, n = np.zeros(len(words) - size + 1, np.uint64), len(words) - size + 1
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + words[i:n + i]
    mixed ^= mixed >> np.uint64(31)
    return mixed * np.uint64(0x9E3779B97F4A7C15)
