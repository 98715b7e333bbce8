"""Word and shingle fingerprints of whole Arrow text columns, computed with numpy inside Spark tasks.

Words are runs of characters other than ASCII white space, compared with A-Z in lower case. A word's
fingerprint is a 64-bit polynomial of its UTF-8 bytes; a shingle's combines those of its words in order.
Fingerprints are the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first `n` powers of `base`, from 1 on, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(_BASE, _BLOCK), powers(_BASE_INVERSE, _BLOCK)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BYTE_VALUE, _CASED_VALUE = mix(_LOWER + np.uint64(1)), mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_KIND = np.where(_IS_SPACE, 0, 2).astype(np.uint8)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _KIND[_first:_last + 1] = 1


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into row ranges of about `limit` bytes; a longer text stands alone.

    Yields the range's first and end row, its UTF-8 bytes, and the byte offset of each row and of the end.
    Nulls count as empty texts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end
    pa.default_memory_pool().release_unused()  # Python workers outlive their tasks


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each row the index of its first word (one more for the end)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # a text ends its last word even where the next text follows without a space
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    joined = inner[inside[inner] & inside[inner + 1]]
    starts[joined] = True
    ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def part_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `word_bounds`, with each word cut into its runs of letters and digits and its runs of other marks."""
    kind = np.zeros(len(data) + 2, dtype=np.uint8)
    kind[1:-1] = _KIND[data]
    change = kind[1:] != kind[:-1]
    change[offsets] = True
    starts, ends = np.flatnonzero(change & (kind[1:] > 0)), np.flatnonzero(change & (kind[:-1] > 0))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, cased: bool = False) -> np.ndarray:
    """64-bit fingerprints of the words between the given byte positions; `cased` tells A-Z from a-z."""
    value = _CASED_VALUE if cased else _BYTE_VALUE
    out = np.zeros(len(starts), dtype=np.uint64)
    for at in range(0, len(data), _BLOCK):
        block = data[at:at + _BLOCK]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(value[block] * _UP[:len(block)], out=sums[1:])
        lo, hi = np.searchsorted(ends, at, side="right"), np.searchsorted(starts, at + len(block))
        begin = np.maximum(starts[lo:hi] - at, 0)
        part = (sums[np.minimum(ends[lo:hi] - at, len(block))] - sums[begin]) * _DOWN[begin]
        if lo < hi and starts[lo] < at:  # the one word that reaches over the block's edge
            part[:1] *= np.uint64(pow(_BASE, int(at - starts[lo]), 1 << 64))
        out[lo:hi] += part
    return mix(out + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of `size` words within each row, and each row's first shingle (one more for the end).

    A row with fewer words, but at least one, has its whole word sequence as one shingle.
    """
    counts = np.diff(rows)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(rows[:-1] - bounds[:-1], n) + np.arange(bounds[-1])
    left = np.repeat(rows[1:], n) - first
    out = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        whole = left > k
        if whole.all():
            out = mix(out + words[first + k])
        else:
            out[whole] = mix(out[whole] + words[first[whole] + k])
    return out, bounds
