"""Documents as sets of word shingles, and fixed-size sketches of those sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from shelfshift.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    generate_odd_constants,
    offsets_to_group_ids,
    mark_run_starts,
    mix_hash64,
    window_hashes,
)
from shelfshift.llm.corpus import (
    Batches,
    Columns,
    BatchFilter,
    map_batches,
    iter_text_chunks,
)
from shelfshift.llm.words import TextBuffer

TOKENS = 128
PARITY_BITS = 2048

_PERMUTATIONS = generate_odd_constants(TOKENS, seed=1).astype(np.uint32)


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, batch_filter: BatchFilter = iter
) -> DataFrame:
    """Return ``doc_id`` and its distinct ``shingles`` as 64-bit hashes for rows that pass ``batch_filter``.

    ASCII letters are lowercased. A text shorter than ``shingle_size`` words yields one shingle, or none if blank.
    """

    def shingle_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batch_filter(batches)):
            shingle_sets = _hash_shingles(chunk["text"], shingle_size)
            yield chunk["doc_id"], to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets(list(map(len, shingle_sets))),
            )

    return map_batches(docs, shingle_batches, "doc_id long, shingles array<long>")


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, min_percent: int
) -> bool:
    """Check whether two sets from ``build_shingle_sets`` have a Jaccard similarity of at least ``min_percent``."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )


def build_sketches(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and three sketches of each shingle set (see ``build_shingle_sets``).

    ``digest`` is equal for equal sets. ``tokens`` is a MinHash signature with one byte per permutation, so two
    sets match on each byte with probability at least their Jaccard similarity. Each shingle flips one bit of
    ``parity``, so the Hamming distance is a lower bound on the size of the sets' symmetric difference.
    """

    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = _hash_shingles(chunk["text"], shingle_size)
            shingles = np.concatenate(shingle_sets)
            offsets = lengths_to_offsets(list(map(len, shingle_sets)))
            digests = [
                xxhash.xxh3_128_digest(shingle_set.tobytes())
                for shingle_set in shingle_sets
            ]
            sketches = (
                _minhash_tokens(shingles, offsets),
                _parity_bitmaps(shingles, offsets),
            )
            yield chunk["doc_id"], np.diff(offsets), digests, *(
                [row.tobytes() for row in rows] for rows in sketches
            )

    return map_batches(
        docs,
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, tokens binary, parity binary",
    )


def _hash_shingles(column: pa.Array, shingle_size: int) -> list[np.ndarray]:
    texts = TextBuffer(pc.ascii_lower(column))
    words = texts.words()
    word_hashes = texts.hashes(words.starts, words.ends)
    shingle_hashes = mix_hash64(window_hashes(word_hashes, shingle_size))
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            shingle_sets.append(sorted_hashes[mark_run_starts(sorted_hashes)])
        else:
            shingle_sets.append(
                mix_hash64(window_hashes(word_hashes[start:end], max(end - start, 1)))
            )
    return shingle_sets


def _minhash_tokens(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    hashes32 = shingles.astype(np.uint32)
    min_hashes = np.zeros((len(offsets) - 1, TOKENS), dtype=np.uint64)
    min_hashes[nonempty_rows] = np.column_stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, offsets[nonempty_rows])
            for multiplier in _PERMUTATIONS
        ]
    )
    return mix_hash64(min_hashes).astype(np.uint8)


def _parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    bit_indices = (
        offsets_to_group_ids(offsets) * PARITY_BITS
        + (shingles >> 32).view(np.int64) % PARITY_BITS
    )
    flip_counts = np.bincount(bit_indices, minlength=(len(offsets) - 1) * PARITY_BITS)
    return np.packbits((flip_counts & 1).astype(bool)).reshape(-1, PARITY_BITS // 8)
