"""Vectorised work on the UTF-8 bytes of Arrow text columns: words, their hashes, and slices of bounded size.

Hashes are 64-bit: a polynomial over random byte values, then a mixing step.
Two different strings share one with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: A-Z to a-z; every other byte stays.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that end at ASCII white space.
NOT_SPACE = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes of words made of digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows into pieces of about ``limit`` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in a row, and where each text starts (one more entry than texts); a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0 or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Powers of the base are held for one block of bytes, and for the starts of blocks.
_BLOCK = 1 << 16


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


class SpanHasher:
    """Hashes any byte ranges of ``data`` after one pass over it."""

    def __init__(self, data: np.ndarray):
        blocks = len(data) // _BLOCK + 1
        self._down = _powers(pow(_INVERSE, _BLOCK, 2**64), blocks)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        for k, up in enumerate(_powers(pow(_BASE, _BLOCK, 2**64), blocks)):
            at = k * _BLOCK
            part = _BYTE_VALUES[data[at : at + _BLOCK]]
            part *= _UP[: len(part)]
            part *= up
            sums = self._sums[at + 1 : at + 1 + len(part)]
            np.cumsum(part, out=sums)
            sums += self._sums[at]

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        down = _DOWN[first % _BLOCK] * self._down[first // _BLOCK]
        return mix((self._sums[end] - self._sums[first]) * down)


def words(data: np.ndarray, starts: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and where each text's words start in that list.

    ``kind`` says of each byte value whether it belongs to a word. Words never
    cross texts.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    inside = kind[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = starts[(starts > 0) & (starts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, starts)


def owners(starts: np.ndarray) -> np.ndarray:
    """The text number of each entry, given where each text's entries start."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def list_array(values: pa.Array | np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """A list column whose row ``i`` holds ``values[starts[i]:starts[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), values if isinstance(values, pa.Array) else pa.array(values))
