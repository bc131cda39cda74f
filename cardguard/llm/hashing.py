"""Hash the words of whole text columns with numpy, without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at a time; one longer text is handled alone.
CHUNK = 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count - 1), modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text starts and ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), ends


def chunks(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows with up to CHUNK bytes, or one longer row."""
    first = 0
    while first < len(ends) - 1:
        last = int(np.searchsorted(ends, ends[first] + CHUNK, side="right")) - 1
        last = min(max(last, first + 1), len(ends) - 1)
        yield first, last
        first = last


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of all words, lower-cased (A-Z), in order.

    Yields (first row, word hashes, bounds) for one range of rows after another;
    row ``first + i`` has the words ``bounds[i]:bounds[i + 1]``.
    """
    data, ends = text_bytes(texts)
    longest = max((int(ends[b] - ends[a]) for a, b in chunks(ends)), default=0)
    up, down = powers(BASE, longest + 1), powers(INVERSE, longest + 1)
    for first, last in chunks(ends):
        text = LOWER[data[ends[first]:ends[last]]]
        bounds = ends[first:last + 1] - ends[first]
        inside = ~SPACE[text]
        cut = np.zeros(len(text) + 1, dtype=bool)  # a text's end also ends its last word
        cut[bounds] = True
        before = np.concatenate([[False], inside[:-1]]) & ~cut[:-1] if len(text) else inside
        after = np.concatenate([inside[1:], [False]]) & ~cut[1:] if len(text) else inside
        starts, stops = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[text] * up[:len(text)])])
        hashes = mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))
        yield first, hashes, np.searchsorted(starts, bounds)
