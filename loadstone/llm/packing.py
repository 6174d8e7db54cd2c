"""Sorted hash lists as short binaries, for exchanges of many hashes.

One row then carries thousands of hashes of one part of the corpus, which
costs a few bytes each in a compressed shuffle instead of a row each.
"""

from __future__ import annotations

import numpy as np


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as differences, stored byte plane by byte
    plane: the high planes are nearly all zero and compress away."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def pack_flags(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unpack_flags(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=n).view(bool)


def found_in(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Which values occur in an ascending array."""
    if not len(sorted_values):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values


def cut_by_high_bits(values: np.ndarray, parts: int) -> list[tuple[int, int, int]]:
    """``(part, start, end)`` of the non-empty runs of an ascending 64-bit
    array when its value range is cut into ``parts`` equal parts."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
    cuts = np.concatenate(([0], np.searchsorted(values, edges), [len(values)]))
    return [(i, int(cuts[i]), int(cuts[i + 1])) for i in np.flatnonzero(np.diff(cuts)).tolist()]
