"""Vectorised hashing of words and byte ranges in UTF-8 text, shared by the text operators.

A byte range is hashed as a polynomial over its bytes. Prefix sums make the hash
of every range of a block available at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
BLOCK_TEXTS = 60_000
_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_CASELESS = np.arange(256)
_CASELESS[65:91] += 32
CASELESS_BYTE_VALUES = BYTE_VALUES[_CASELESS]


_POWERS_STEP = 1 << 18
_longest_powers: list[np.ndarray] = []


def _powers(length: int) -> list[np.ndarray]:
    """At least ``length`` powers of the multiplier and of its inverse modulo 2**64; only the longest tables are kept."""
    if not _longest_powers or len(_longest_powers[0]) < length:
        _longest_powers.clear()
        for factor in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            powers = np.full(-(-length // _POWERS_STEP) * _POWERS_STEP, np.uint64(factor), dtype=np.uint64)
            powers[0] = 1
            _longest_powers.append(np.cumprod(powers, dtype=np.uint64, out=powers))
    return _longest_powers


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values=BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each byte range ``data[start:end]``; equal bytes give equal hashes."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_blocks(ids: pa.Array, texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (ids, bytes, offsets) for runs of whole texts of about ``block_bytes``; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts), first + BLOCK_TEXTS)
        yield ids.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_ranges(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word; ``separator[byte]`` tells which bytes part words."""
    inside = ~separator[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] |= inside[edges]
    closes[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1
