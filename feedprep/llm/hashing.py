"""Hashes of any slice of a long sequence, for tasks that compare windows of text.

A sequence of 64-bit symbols gets one running polynomial sum; the hash of any slice is then two lookups, one
subtraction and one multiplication, whatever the slice's length. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """1, base, base^2, ... for at least ``length`` entries; kept for the next call in the same process."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:length]


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, so that near values get unrelated hashes."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


BYTE_SYMBOLS = scramble(np.arange(1, 257, dtype=np.uint64))


class SliceHashes:
    """Hashes of slices of ``symbols`` (uint64)."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * _power_table(_BASE, len(symbols)), out=self.sums[1:])
        self.inverse = _power_table(_INVERSE, len(symbols) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of symbols[start:end] for each pair; equal slices of equal length get equal hashes."""
        return scramble((self.sums[end] - self.sums[start]) * self.inverse[start])


def text_blocks(batch: pa.RecordBatch, column: str, block_bytes: int = 1_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole texts of about ``block_bytes`` (one longer text is a run of its own).

    Yields the row number of the run's first text, the UTF-8 bytes of all its texts, and where each text starts in
    them, with the total length last. A null text counts as an empty one.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, side="right")) - 1)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def text_words(data: np.ndarray, at: np.ndarray, solid: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of several texts: start and end byte of each word, and the number of the first word of each text.

    ``solid`` marks the bytes that belong to words; by default all but white space.
    """
    if solid is None:
        solid = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    before = np.zeros(len(data), dtype=bool)
    before[1:] = solid[:-1]
    before[at[:-1][at[:-1] < len(data)]] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = solid[1:]
    ends_at = at[1:][at[1:] > 0] - 1
    after[ends_at[ends_at < len(data)]] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, at)
