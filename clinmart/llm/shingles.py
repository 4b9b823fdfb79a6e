"""Word and shingle hashes of whole texts, computed on Arrow string buffers.

A word is a run of bytes outside space, tab, newline, vertical tab, form feed
and carriage return, with A-Z lower-cased. A document's shingles are its runs of
five consecutive words; a text of one to four words is one shingle, a text
without words (or NULL) has none. Hashes are 64 bits wide and depend on the
words alone, so every task of every run computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: close inputs give unrelated outputs."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) pairs of about CHUNK_BYTES of text; a longer text stands alone."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, texts.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, lower: bool = True, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a slice of texts, in order, and each row's first index (one more than rows).

    between tells for each of the 256 bytes whether it stands between words.
    """
    texts = texts.cast(pa.large_string())
    rows = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    n_bytes = int(rows[-1] - rows[0])
    if n_bytes == 0:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[rows[0] : rows[-1]]
    rows = rows - rows[0]
    space = between[raw]
    first = np.empty(n_bytes, dtype=bool)
    first[0] = True
    first[1:] = space[:-1]
    first[rows[:-1][rows[:-1] < n_bytes]] = True
    starts = np.flatnonzero(first & ~space)
    if len(starts) == 0:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    values = (_LOWER[raw] if lower else raw).astype(np.uint64) + _U(1)
    values[space] = 0
    values *= _powers(_BASE, n_bytes)
    sums = np.add.reduceat(values, starts)
    hashes = mix64(sums * _powers(_BASE_INVERSE, n_bytes)[starts])
    return hashes, np.searchsorted(starts, rows)


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of a slice of texts, repeats included, and each row's first index."""
    words, rows = word_hashes(texts)
    counts = np.diff(rows)
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    factors = mix64(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | _U(1)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, dtype=np.uint64)])
    total = np.zeros(len(words), dtype=np.uint64)
    for i, factor in enumerate(factors):
        total += padded[i : i + len(words)] * factor
    at = np.repeat(rows[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
    out = total[at]
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        short = words[rows[row] : rows[row + 1]]
        out[bounds[row]] = np.sum(short * factors[: len(short)]) ^ _U(len(short))
    return mix64(out), bounds


def distinct_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each row's sorted set of shingle hashes."""
    for _, part in chunks(texts):
        hashes, bounds = shingle_hashes(part)
        for row in range(len(part)):
            yield np.unique(hashes[bounds[row] : bounds[row + 1]])
