"""NumPy and Arrow helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Multipliers from the SplitMix64 finaliser.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def generate_odd_constants(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are deterministic across machines."""
    return mix_hash64(
        mix_hash64(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed)
    ) | np.uint64(1)


_LEVEL_FACTORS = generate_odd_constants(32)


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow single-element windows to ``width`` by repeated pairwise merging."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` hashes, indexed by window start."""
    for shift, factor in zip(_doubling_shifts(width), _LEVEL_FACTORS):
        combined = hashes[:-shift] * factor
        combined += hashes[shift:]
        hashes = combined
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, indexed by window start."""
    for shift in _doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert group lengths to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_weighted_slices(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) indices of consecutive slices whose weights sum to about ``target_weight``."""
    return pairwise(
        [
            *np.flatnonzero(
                mark_run_starts(lengths_to_offsets(weights)[:-1] // target_weight)
            ).tolist(),
            len(weights),
        ]
    )


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each group, returning 0 for empty groups."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_first = np.ones(len(starts), dtype=bool)
    is_first[1:] = starts[1:] > max_ends[:-1]
    return starts[is_first], max_ends[np.roll(is_first, -1)]


def find_sorted_positions(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def concat_column_bytes(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
