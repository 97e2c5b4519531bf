"""Minimizers: content-defined anchors, so identical windows get the same anchor regardless of their position.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from collections.abc import Iterator

import numpy as np

MAX_WINDOW_BYTES = 1 << 15

# A run of consecutive windows sharing an anchor: their byte range and the number of positions where it was selected.
ANCHOR_RUN_DTYPE = np.dtype(
    [("anchor", np.int64), ("start", np.int32), ("end", np.int32), ("hits", np.int32)]
)

_WINDOW_BATCH_SIZE = 1 << 15
_POSITIONS = np.arange(_WINDOW_BATCH_SIZE + MAX_WINDOW_BYTES, dtype=np.uint64)
_POSITION_MASK = np.uint64(len(_POSITIONS) - 1)

# Polynomial hash modulo 2**64. The base is odd, so it is invertible. Collisions only add extra bytes to compare.
_HASH_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(len(_POSITIONS), _HASH_BASE, np.uint64))
_INVERSE_POWERS = np.cumprod(
    np.full(len(_POSITIONS), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
) * np.uint64(_HASH_BASE)


def find_anchor_runs(content: bytes, window_size: int, anchor_size: int) -> np.ndarray:
    """Group the sliding windows of `content` (at least `window_size` bytes long) into `ANCHOR_RUN_DTYPE` runs.

    A window's anchor is the minimum hash of its `anchor_size`-byte substrings. Each window belongs to exactly one run.
    If `anchor_size` equals `window_size`, each window forms its own run.
    """
    return np.concatenate(
        list(_stretches(np.frombuffer(content, np.uint8), window_size, anchor_size))
    )


def _stretches(
    data: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[np.ndarray]:
    for offset in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        hashes = _rolling_hashes(
            data[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1], anchor_size
        )
        minimizers = _sliding_minimum(
            hashes & ~_POSITION_MASK | _POSITIONS[: len(hashes)],
            window_size - anchor_size + 1,
        )
        minimizer_bounds = _run_bounds(minimizers)
        anchors = hashes[minimizers[minimizer_bounds[:-1]] & _POSITION_MASK]
        # Periodic text selects the same anchor at successive positions; merge these into a single run.
        anchor_bounds = (
            _run_bounds(anchors)
            if anchor_size < window_size
            else np.arange(len(minimizer_bounds))
        )
        runs = np.empty(len(anchor_bounds) - 1, ANCHOR_RUN_DTYPE)
        runs["anchor"] = anchors[anchor_bounds[:-1]].view(np.int64)
        runs["start"] = minimizer_bounds[anchor_bounds[:-1]] + offset
        runs["end"] = minimizer_bounds[anchor_bounds[1:]] + (offset + window_size - 1)
        runs["hits"] = anchor_bounds[1:] - anchor_bounds[:-1]
        yield runs


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _POWERS[: len(data)], out=prefix_sums[1:])
    return (prefix_sums[size:] - prefix_sums[:-size]) * _INVERSE_POWERS[
        : len(prefix_sums) - size
    ]


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]
