"""Vectorised word hashing over the UTF-8 bytes of an Arrow string column.

White space is ASCII only (U+0020 and U+0009 to U+000D), so words can be found on bytes.
A-Z count as a-z. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = np.random.default_rng(20_240).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_RADIX = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_table(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets) of blocks of about 512 KB; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row where its words begin (one more at the end)."""
    hashes, starts, _ = located_words(data, offsets, SPACE)
    return hashes, np.searchsorted(starts, offsets)


def located_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of all words in order; ``between`` marks the byte values that no word holds."""
    global _powers, _inverses
    if len(_powers) <= len(data):
        _powers = _power_table(_RADIX, len(data) + 1)
        _inverses = _power_table(pow(_RADIX, -1, 2**64), len(data) + 1)
    inside = np.append(~between[data], False)
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[row_starts] = inside[row_starts]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & (~inside[1:] | begins[1:])
    ends = np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts]), starts, ends


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``width``-word shingles as sorted hashes.

    A text with fewer words is one shingle, the whole sequence; without words it is empty.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, _, data, offsets in text_blocks(texts):
        words, bounds = word_hashes(data, offsets)
        full = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            full += words[k:k + len(full)] * factors[k]
        full = mix(full)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            count = end - start
            if count >= width:
                yield np.unique(full[start:end - width + 1])
            elif count:
                yield mix((words[start:end] * factors[:count]).sum(keepdims=True) + np.uint64(count))
            else:
                yield np.zeros(0, np.uint64)
