"""NumPy suffix arrays for byte strings: construction, longest common prefix (LCP) arrays and search."""

from __future__ import annotations

import numpy as np

from shelfshift.llm.arrays import mark_run_starts

# Two ranks and a position must fit into one 63-bit sort key.
MAX_BYTES = (1 << 21) - 1
_LANE_LENGTH = 64


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return the start offsets of the sorted suffixes, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first grouped by as many leading symbols as fit into a key. Each pass then doubles the
    sorted depth by refining each group on the rank of the suffix ``depth`` positions ahead. Suffixes in
    singleton groups are already in their final position and are skipped in later passes.
    """
    size = len(text)
    if size > MAX_BYTES:
        raise ValueError(f"a shard may hold {MAX_BYTES} bytes, not {size}")
    bits = size.bit_length()
    keys, depth = _pack_leading_symbols(np.frombuffer(text, np.uint8), 63 - bits)
    slots = suffixes = np.arange(size)
    suffix_array = np.empty(size, dtype=np.int64)
    rank = np.zeros(size + 1, dtype=np.int32)
    while len(slots):
        keys = np.sort(keys << bits | suffixes)
        suffix_array[slots] = suffixes = keys & ((1 << bits) - 1)
        is_group_start = mark_run_starts(keys >> bits)
        rank[suffixes] = group = np.maximum.accumulate(slots * is_group_start) + 1
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group[unsorted] << bits | rank.take(suffixes + depth, mode="clip")
        depth *= 2
    return suffix_array


def _pack_leading_symbols(data: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an integer key, with 0 as the end-of-text sentinel.

    Returns the keys and the number of symbols per key.
    """
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    depth = key_bits // symbol_bits
    symbols = np.append(codes.take(data), np.zeros(depth, dtype=np.int64))
    keys = np.zeros(len(data), dtype=np.int64)
    for shift in range(depth):
        keys <<= symbol_bits
        keys |= symbols[shift : shift + len(data)]
    return keys, depth


def build_lcp_array(text: bytes, suffix_array: np.ndarray, limit: int) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``limit`` bytes (Kasai et al., 2001).

    In text order, the LCP decreases by at most one from a suffix to the next, so each comparison resumes
    where the last one stopped. The scan is vectorised over many lanes and compares eight bytes at a time.
    """
    size = len(text)
    blocks = np.ndarray(size + 1, "<u8", text + bytes(8), strides=(1,)).copy()
    previous = np.empty(size, dtype=np.int64)
    lcp = np.empty(size, dtype=np.int64)
    previous[suffix_array] = np.append(size, suffix_array)[:-1]
    max_lcp = np.minimum(size - np.maximum(np.arange(size), previous), limit)
    pos = np.arange(0, size, _LANE_LENGTH)
    lane_ends = np.minimum(pos + _LANE_LENGTH, size)
    match_len = np.zeros_like(pos)
    while len(pos):
        diff_bits = blocks[pos + match_len] ^ blocks[previous[pos] + match_len]
        bound = max_lcp[pos]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        lcp[pos] = match_len = np.minimum(match_len + equal_bytes, bound)
        is_done = (equal_bytes < 8) | (match_len == bound)
        pos = pos + is_done
        match_len = np.maximum(match_len - is_done, 0)
        if not (is_active := pos < lane_ends).all():
            pos = pos[is_active]
            lane_ends = lane_ends[is_active]
            match_len = match_len[is_active]
    return lcp[suffix_array]


def merge_sorted(
    strings: np.ndarray, merged: np.ndarray, incoming: np.ndarray
) -> np.ndarray:
    """Insert ``incoming`` into ``merged`` by binary search, skipping strings that are already present.

    Both hold row indices into the byte matrix ``strings``, sorted by string value and without duplicates.
    """
    if not len(merged):
        return incoming
    existing = strings[merged]
    candidates = strings[incoming]
    string_dtype = f"S{strings.shape[1]}"
    positions = np.searchsorted(
        existing.view(string_dtype).ravel(), candidates.view(string_dtype).ravel()
    )
    is_new = (existing.take(positions, axis=0, mode="clip") != candidates).any(axis=1)
    return np.insert(merged, positions[is_new], incoming[is_new])
