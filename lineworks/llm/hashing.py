"""64-bit hashes of substrings, words and word shingles for blocks of texts, as NumPy operations.

A polynomial hash over the bytes gives the hash of any substring from two prefix sums. Hashes
depend on the bytes alone, so every task of a job agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64)
# Texts are worked through in blocks of about this many bytes; a longer text is a block of its own.
# Hashing takes up to a hundred times as much memory as the block.
BLOCK_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of each 64-bit number over the whole word (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SubstringHash:
    """Hashes of substrings ``[start, end)`` of one byte array."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        factors = np.full(n + 1, _BASE, np.uint64)
        factors[0] = 1
        powers = np.cumprod(factors)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:n], out=self.sums[1:])
        factors[1:] = _INVERSE
        self.undo = np.cumprod(factors)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.undo[start] + end.astype(np.uint64) - start.astype(np.uint64))


def blocks(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cuts record batches into blocks of about ``BLOCK_BYTES`` and lists each block's texts (null: empty)."""
    for batch in batches:
        begin = size = 0
        texts: list[bytes] = []
        for i, value in enumerate(batch.column(column)):
            raw = value.as_buffer()
            texts.append(b"" if raw is None else raw.to_pybytes())
            size += len(texts[-1])
            if size >= BLOCK_BYTES or i + 1 == batch.num_rows:
                yield batch.slice(begin, i + 1 - begin), texts
                begin, size, texts = i + 1, 0, []


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space."""
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], solid, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text with
    fewer words has its whole sequence as one shingle; a text without words has none.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends = word_bounds(data)
    words = SubstringHash(data)(starts, ends)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    last = np.searchsorted(starts, text_ends)
    first = np.append(0, last[:-1])

    def joined(n: int) -> np.ndarray:
        total = np.full(max(0, len(words) - n + 1), n, np.uint64)
        for i in range(n):
            total = mix(total + words[i : i + len(total)])
        return total

    whole, found = joined(width), []
    for a, b in zip(first.tolist(), last.tolist()):
        if b - a >= width:
            found.append(np.unique(whole[a : b - width + 1]))
        elif b > a:
            total = np.full(1, b - a, np.uint64)
            for i in range(a, b):
                total = mix(total + words[i : i + 1])
            found.append(total)
        else:
            found.append(np.empty(0, np.uint64))
    return found
