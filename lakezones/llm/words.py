"""Words of whole texts as 64-bit hashes, computed a column of texts at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  Texts stay in Arrow's byte buffer; no Python object is made
per word, so a task hashes tens of megabytes of text a second.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
"""Bytes hashed at once; bounds the working arrays whatever the length of a text."""

BATCH_BYTES = 4 << 20
"""Bytes of text that one slice of a batch holds, unless a single text is longer."""

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """The words of a column of texts: text i has the words first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's offset in them; null texts are empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash every word; ``lower`` folds A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SEPARATOR[data], out=inside[:-1])
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    if lower:
        data = _LOWER[data]
    return Words(starts, ends, _hash_spans(data, starts, ends), np.searchsorted(starts, offsets), data)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), dtype=np.uint64)
    up, down = powers(_BASE, SEGMENT_BYTES + 1), powers(_INVERSE, SEGMENT_BYTES + 1)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + SEGMENT_BYTES, side="right")))
        length = int(ends[to - 1] - begin)
        if length >= len(up):
            up, down = powers(_BASE, length + 1), powers(_INVERSE, length + 1)
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum((data[begin : begin + length].astype(np.uint64) + np.uint64(1)) * up[:length], out=sums[1:])
        left = starts[at:to] - begin
        hashes[at:to] = (sums[ends[at:to] - begin] - sums[left]) * down[left]
        at = to
    return mix(hashes)


def run_hashes(hashes: np.ndarray, length: int, base: int = _BASE) -> np.ndarray:
    """Hash every run of ``length`` consecutive words; fewer words have no run."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(base, len(hashes)), out=sums[1:])
    return mix((sums[length:] - sums[:count]) * powers(pow(base, -1, 1 << 64), count))


def slices(batch: pa.RecordBatch, texts: int, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``size`` bytes of text; ``texts`` is the column's position."""
    _, offsets = text_bytes(batch.column(texts))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
