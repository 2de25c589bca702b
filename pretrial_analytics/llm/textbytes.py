"""Texts of Arrow batches as NumPy byte arrays: slices, word bounds and word hashes.

The operators of this package work on UTF-8 bytes in bulk. A batch is cut into
slices of a few megabytes of text first, so memory does not follow the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Lower-cases A-Z; letters, digits and non-ASCII bytes stay, the rest becomes a blank.
PLAIN_WORDS = np.full(256, 32, np.uint8)
for _byte in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    PLAIN_WORDS[_byte] = _byte
PLAIN_WORDS[65:91] = np.arange(97, 123)

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each row; null counts as empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[ends[0] : ends[-1]], ends - ends[0]


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of about ``max_bytes`` of text; a longer text comes alone."""
    _, offsets = text_bytes(batch[column])
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), len(batch))
        yield batch.slice(start, end - start)
        start = end


def word_bounds(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes of one kind, and the first run of each row.

    Bytes of kind 0 or False lie between words. Words never cross rows. The third
    array has one entry more than rows.
    """
    cut = np.ones(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    word = kind[bounds[:-1]] != 0
    starts = bounds[:-1][word]
    return starts, bounds[1:][word], np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling sums from which ``span_hashes`` takes the hash of any byte range."""
    powers = _powers(1 << max(21, int(len(data) + 1).bit_length()))[0]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges; equal bytes have equal hashes anywhere."""
    inverse = _powers(1 << max(21, int(len(sums)).bit_length()))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread all input bits over all output bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
