"""Word and shingle hashing of whole texts with numpy.

A batch of texts is hashed as one byte buffer, so cost per byte does not
depend on how the text is divided into documents or words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tessera.shipping import ship_by_value

ship_by_value(__name__)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LANES = np.array([0xD1342543DE82EF95, 0xAF251AF3B0F025B5, 0xB564EF22EC7AECE5, 0xF7C2EBC08F67F2B5], dtype=np.uint64)
_BLOCK = 1 << 12


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(_BASE_INVERSE, _BLOCK + 1)


def word_hashes(data: bytes, lower: bool = True) -> np.ndarray:
    """64-bit hashes of the words of ``data``, in order.

    Words are runs of bytes other than space and 0x09-0x0D; ``lower`` turns
    ``A-Z`` into ``a-z`` first.  Equal words hash alike wherever they stand.
    """
    raw = np.frombuffer(data.lower() if lower else data, dtype=np.uint8)
    if not len(raw):
        return np.empty(0, dtype=np.uint64)
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # Prefix sums of byte * base^(position in block), chained over blocks.
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    for at in range(0, len(raw), _BLOCK):
        part = (raw[at : at + _BLOCK].astype(np.uint64) + np.uint64(1)) * _UP[: min(_BLOCK, len(raw) - at)]
        np.cumsum(part, out=sums[at + 1 : at + 1 + len(part)])
    block = starts // _BLOCK
    value = np.where(ends <= (block + 1) * _BLOCK, sums[ends], np.uint64(0)) - np.where(starts % _BLOCK == 0, np.uint64(0), sums[starts])
    value = value * _DOWN[starts % _BLOCK]
    for i in np.flatnonzero(ends > (block + 1) * _BLOCK):
        value[i] = _long_word(raw[starts[i] : ends[i]])
    return mix64(value)


def _long_word(word: np.ndarray) -> np.uint64:
    """The same hash for a word that crosses a block edge."""
    total, scale = 0, 1
    for at in range(0, len(word), _BLOCK):
        part = word[at : at + _BLOCK].astype(np.uint64) + np.uint64(1)
        total += scale * int(np.sum(part * _UP[: len(part)], dtype=np.uint64))
        scale = scale * int(_UP[_BLOCK]) % (1 << 64)
    return np.uint64(total % (1 << 64))


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a
    text without words (or null) has none.
    """
    lanes = np.resize(_LANES, width) + np.arange(width, dtype=np.uint64) * np.uint64(2)
    for text in texts:
        words = word_hashes(text.encode("utf-8", "surrogatepass")) if text else np.empty(0, dtype=np.uint64)
        n = len(words)
        if n == 0:
            yield words
        elif n < width:
            yield mix64(np.sum(words * lanes[:n], keepdims=True) + np.uint64(n))
        else:
            value = words[: n - width + 1] * lanes[0]
            for i in range(1, width):
                value = value + words[i : n - width + 1 + i] * lanes[i]
            yield np.unique(mix64(value))
