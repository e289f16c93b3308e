"""Hashed word shingles of whole texts, computed with numpy on Arrow's text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
#: Bytes hashed at a time; bounds the memory that a long text takes.
PIECE = 1 << 20

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                    0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], _U)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.cumprod(out, dtype=_U)


class WordHasher:
    """Hashes of the words of lower-cased bytes; words end at ASCII white space."""

    def __init__(self) -> None:
        self.up, self.down = _powers(_BASE, PIECE), _powers(_BACK, PIECE)

    def __call__(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and start of every word; ``begins`` marks bytes where a new text starts."""
        n = len(data)
        if n > len(self.up):
            self.up, self.down = _powers(_BASE, n), _powers(_BACK, n)
        solid = ~_SPACE[data]
        fresh = solid.copy()
        fresh[1:] &= ~solid[:-1] | begins[1:]
        last = solid.copy()
        last[:-1] &= ~solid[1:] | begins[1:]
        start, end = np.flatnonzero(fresh), np.flatnonzero(last)
        total = np.cumsum((_LOWER[data].astype(_U) + _U(1)) * self.up[:n], dtype=_U)
        before = np.where(start > 0, total[start - 1], _U(0))
        return mix((total[end] - before) * self.down[start] + (end - start).astype(_U)), start


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and its row offsets; NULL reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def _words_of_long_text(hasher: WordHasher, data: np.ndarray) -> np.ndarray:
    """Hash a text piece by piece, each cut at white space (or a longer piece, for a longer word)."""
    out, lo = [], 0
    while lo < len(data):
        hi, size = min(lo + PIECE, len(data)), PIECE
        while hi < len(data):
            spaces = np.flatnonzero(_SPACE[data[lo:hi]])
            if len(spaces):
                hi = lo + int(spaces[-1]) + 1
                break
            size *= 2
            hi = min(lo + size, len(data))
        out.append(hasher(data[lo:hi], np.zeros(hi - lo, bool))[0])
        lo = hi
    return np.concatenate(out)


def _shingles(words: np.ndarray) -> np.ndarray:
    n = len(words) - WIDTH + 1
    total = words[:n] * _PLACES[0]
    for k in range(1, WIDTH):
        total = total + words[k:k + n] * _PLACES[k]
    return mix(total)


def shingle_sets(column: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its five-word shingles.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    data, at = _text_bytes(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + PIECE, "right")) - 1)
        lo, hi = int(at[row]), int(at[stop])
        if stop == row + 1 and hi - lo > PIECE:
            words = _words_of_long_text(hasher, data[lo:hi])
            bounds = np.array([0, len(words)])
        else:
            begins = np.zeros(hi - lo + 1, bool)
            begins[at[row:stop] - lo] = True
            words, start = hasher(data[lo:hi], begins[:-1])
            bounds = np.searchsorted(start, at[row:stop + 1] - lo)
        every = _shingles(words) if len(words) >= WIDTH else words[:0]
        for i, j in zip(bounds[:-1], bounds[1:], strict=True):
            if j - i >= WIDTH:
                yield np.unique(every[i:j - WIDTH + 1])
            elif j > i:
                short = np.sum(words[i:j] * _PLACES[:j - i], dtype=_U) + _U(j - i)
                yield mix(np.array([short ^ _U(0x5851F42D4C957F2D)], _U))
            else:
                yield words[:0]
        row = stop
