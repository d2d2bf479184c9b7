"""Number arrays as compact binary columns, and shared steps on sorted arrays."""

from __future__ import annotations

import numpy as np


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then the second ones, and so on; equal bytes compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes | memoryview) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def group_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def runs(values: np.ndarray) -> list[slice]:
    """The runs of equal values in a sorted array."""
    starts = group_starts(values).tolist()
    return [slice(a, b) for a, b in zip(starts, [*starts[1:], len(values)][: len(starts)], strict=True)]


def part_bits(total_bytes: int, part_bytes: int) -> int:
    """Leading hash bits that deal so many bytes into parts of about part_bytes."""
    return max(1, (max(1, total_bytes) // part_bytes).bit_length())
