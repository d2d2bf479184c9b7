"""Words of many texts at once: positions and 64-bit hashes as numpy arrays.

Texts reach a task as Arrow batches. Working on the bytes of a whole block of
texts keeps the cost of a word at a few nanoseconds, where a Python object per
word would cost hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_SLICE = 1 << 17

#: True for the bytes that belong to words: all but the ASCII white space.
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[0x20, *range(0x09, 0x0E)]] = False

#: True for ASCII letters and digits and for every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_FOLDED = np.arange(256)
_FOLDED[0x41:0x5B] += 0x20

_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """The words of consecutive rows of a batch."""

    first_row: int
    data: np.ndarray  # bytes of all texts of the batch
    starts: np.ndarray  # first byte of each word in data
    ends: np.ndarray  # the byte after each word
    hashes: np.ndarray
    bounds: np.ndarray  # for each row its first word, then the number of words

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches of a task in smaller ones, so that a worker holds little besides its input; unused memory goes back to the system."""
    for batch in batches:
        for at in range(0, max(1, len(batch)), rows):
            yield batch.slice(at, rows)
        pa.default_memory_pool().release_unused()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def word_blocks(texts: pa.Array, letters: np.ndarray, fold: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Words of the texts, in blocks of whole texts of about block_bytes.

    letters tells which bytes belong to words. With fold, hashes ignore the case of A-Z.
    """
    data, offsets = text_bytes(texts)
    codes = _BYTE_CODES[_FOLDED] if fold else _BYTE_CODES
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        edges = offsets[row : end + 1]
        parts = [_hashed(data, lo, hi, edges, letters, codes) for lo, hi in _slices(data, edges, letters)]
        starts, ends, hashes = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        bounds = np.append(np.searchsorted(starts, edges[:-1]), len(starts))
        yield Words(row, data, starts, ends, hashes, bounds)
        row = end


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of so many consecutive words; runs may cross texts."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total *= _WINDOW_BASE
        total += hashes[i : i + n]
    return mix(total)


def _slices(data: np.ndarray, edges: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into pieces that end between words, so that memory stays small for a very long text."""
    at, last = int(edges[0]), int(edges[-1])
    while at < last:
        to = min(at + _SLICE, last)
        while to < last:
            between = np.flatnonzero(~letters[data[to : to + _SLICE]])
            if len(between):
                to += int(between[0])
                break
            to = min(to + _SLICE, last)
        yield at, to
        at = to


def _hashed(data: np.ndarray, lo: int, hi: int, edges: np.ndarray, letters: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    part = data[lo:hi]
    inside = letters[part]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = edges[(edges > lo) & (edges < hi)] - lo  # words of two texts may touch
    first[cuts] |= inside[cuts]
    last[cuts - 1] |= inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(codes[part] * _power_table(_BASE, len(part)), out=sums[1:])
    return starts + lo, ends + lo, mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(part) + 1)[starts])


def _power_table(base: int, length: int) -> np.ndarray:
    if len(_powers.get(base, ())) < length:
        steps = np.full(max(length, 2 * _SLICE), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:length]


def group_counts(values: np.ndarray) -> np.ndarray:
    """How often each distinct value occurs."""
    ordered = np.sort(values)
    return np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
