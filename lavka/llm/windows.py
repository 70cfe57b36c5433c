"""Rabin-Karp hashes of words and word windows, for a whole batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd, so that a factor can be divided out again modulo 2 ** 64; with remainder 3 by 8, sums of
# powers with mixed signs have few factors of two, so few bits are lost.
_BYTE_BASE = 0x9E3779B97F4A7C13
_WORD_BASE = 0xC2B2AE3D27D4EB4B


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base & (1 << 64) - 1, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _spans(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """The polynomial hash of ``values[start:end]`` for every pair, from one running sum."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values))[:-1], out=total[1:])
    return _mixed((total[end] - total[start]) * _powers(pow(base, -1, 1 << 64), len(values))[start])


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread differences to all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


class Windows:
    """The words of a batch of texts, as places in their joined bytes, with their hashes.

    Words end at ASCII white space. ``row`` is the text of each word and ``first`` the number of
    each text's first word.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        raw = texts.buffers()[2] if len(texts) else None
        data = np.frombuffer(raw, np.uint8)[edges[0]:edges[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
        edges = edges - edges[0]
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = (data != 32) & ((data < 9) | (data > 13))
        begins, ends = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
        # Texts follow each other without a gap, so their edges part words too.
        cut = edges[1:-1][solid[edges[1:-1]] & solid[edges[1:-1] + 1]]
        begins[cut] = ends[cut] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        self.first = np.searchsorted(start, edges)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.words = _spans(data.astype(np.uint64) + np.uint64(1), start, end, _BYTE_BASE)

    def hashes(self, width: int) -> np.ndarray:
        """The hash of every ``width`` neighbouring words, across texts too."""
        start = np.arange(max(len(self.words) - width + 1, 0))
        return _spans(self.words, start, start + width, _WORD_BASE)

    def whole(self, width: int) -> np.ndarray:
        """Whether each window of ``width`` words lies in one text."""
        return self.row[width - 1:] == self.row[:max(len(self.row) - width + 1, 0)]
