"""Compact document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once; the hash's high bits name one of BINS bins,
and each bin keeps its smallest hash. An empty bin copies a bin picked by hashing
its own number again and again until a full one comes up, which keeps estimates
unbiased. Of every bin only BITS low-order bits are stored, as hexadecimal text;
the estimate corrects for values that agree by chance. The bits are taken after the
bin's number is mixed in, so a value that fills many bins looks different in each, and
texts with few shingles are told apart as well as others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from clinmart.llm.shingles import distinct_shingles, mix64

BINS = 256
BITS = 4
_PICKS = 64


def _pick_table() -> np.ndarray:
    """For every bin, the bins that it asks in turn when it is empty."""
    return (mix64(np.arange(1, BINS * _PICKS + 1, dtype=np.uint64)) % np.uint64(BINS)).astype(int).reshape(BINS, _PICKS)


def sketch(shingles: np.ndarray, picks: np.ndarray) -> bytes:
    """The packed fingerprint of a sorted set of shingle hashes; that of an empty set is all zero bits."""
    if len(shingles) == 0:
        return bytes(BINS * BITS // 8)
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(int)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values, full = np.zeros(BINS, dtype=np.uint64), np.zeros(BINS, dtype=bool)
    values[bins[first]], full[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~full)
    if len(empty):
        asked = full[picks[empty]]
        source = picks[empty, np.argmax(asked, axis=1)]
        # With very few full bins the picks can all miss; the next full bin then serves.
        later = bins[first][np.searchsorted(bins[first], empty) % len(first)]
        values[empty] = values[np.where(asked.any(axis=1), source, later)]
    low = (mix64(values ^ mix64(np.arange(1, BINS + 1, dtype=np.uint64))) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return (low[0::2] << 4 | low[1::2]).tobytes()


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; NULL counts as empty."""
    picks = _pick_table()
    return pa.array([sketch(s, picks).hex() for s in distinct_shingles(texts.fill_null(""))], pa.string())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """The estimated Jaccard similarity, 0 to 1, of the shingles behind two fingerprints.

    Texts without words are alike, and unlike all others.
    """
    if len(left) == 0:
        return pa.array([], pa.float64())
    a, b = (
        np.frombuffer(bytes.fromhex("".join(x.to_pylist())), dtype=np.uint8).reshape(len(x), -1) for x in (left, right)
    )
    equal = ((a >> 4 == b >> 4).sum(axis=1) + (a & 15 == b & 15).sum(axis=1)) / BINS
    chance = 2.0**-BITS
    found = np.clip((equal - chance) / (1 - chance), 0.0, 1.0)
    found[a.any(axis=1) != b.any(axis=1)] = 0.0
    return pa.array(found)
