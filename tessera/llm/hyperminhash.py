"""HyperMinHash sketches of shingle sets (Yu and Weber, 2017).

A set's hashes are dealt into buckets.  Each bucket keeps its smallest hash
as a count of leading zeros and the ten bits after them: two bytes instead
of eight.  Two sets agree in a bucket about as often as their Jaccard
similarity, plus a small chance that different hashes look alike.
"""

from __future__ import annotations

import numpy as np

from tessera.shipping import ship_by_value

ship_by_value(__name__)

BANDS, ROWS = 32, 5
BUCKETS = BANDS * ROWS
_MANTISSA_BITS = 10
# Chance that the smallest of two unrelated buckets share zeros and mantissa.
_COLLISION = 1 / (3 << _MANTISSA_BITS)
_ORDER = np.random.default_rng(7).permuted(np.tile(np.arange(BUCKETS, dtype=np.int16), (BUCKETS, 1)), axis=1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of 64-bit hashes.

    An empty bucket borrows from a filled one, in an order fixed for each
    bucket, so small sets can be compared in every bucket too.
    """
    bucket = (hashes >> np.uint64(32)) * np.uint64(BUCKETS) >> np.uint64(32)
    smallest = np.full(BUCKETS, 1 << 32, dtype=np.int64)
    np.minimum.at(smallest, bucket.astype(np.int64), (hashes & np.uint64(0xFFFFFFFF)).astype(np.int64))
    filled = smallest < 1 << 32
    width = np.frexp(smallest.astype(np.float64))[1]  # bits after the leading zeros
    shift = width - 1 - _MANTISSA_BITS
    mantissa = np.where(shift >= 0, smallest >> np.maximum(shift, 0), smallest << np.maximum(-shift, 0)) & ((1 << _MANTISSA_BITS) - 1)
    out = ((32 - width) << _MANTISSA_BITS | mantissa).astype(np.uint16)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        lender = np.where(filled, _ORDER[empty], BUCKETS).argmin(axis=1)
        out[empty] = out[lender]
    return out


def similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of rows of registers, collisions taken out."""
    agree = np.mean(left == right, axis=-1)
    return np.maximum(0.0, (agree - _COLLISION) / (1 - _COLLISION))
