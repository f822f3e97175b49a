"""Byte-level substring deduplication using suffix arrays.

Candidate duplicate text is partitioned into buckets (see ``pieces``), and each bucket is split into shards
in corpus order. A shard's suffix and LCP arrays group its identical substrings. Its distinct substrings
are then merged with those of earlier shards by binary search. The final merged array holds the first
occurrences; every other occurrence is a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.llm.arrays import (
    lengths_to_offsets,
    group_sums,
    concat_ranges,
    mark_run_starts,
)
from shelfshift.llm.corpus import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    deduplicate_by_id,
    iter_text_chunks,
)
from shelfshift.llm.pieces import (
    PartitionOptions,
    Piece,
    Span,
    WindowOptions,
    remove_spans,
    find_repeated_spans,
    get_buffer_spans,
)
from shelfshift.llm.suffix_array import (
    build_lcp_array,
    merge_sorted,
    build_suffix_array,
)
from shelfshift.llm.words import TextBuffer

# Keep shards small enough that their arrays fit in the CPU cache during sorting.
_DEFAULT_PARTITION_OPTIONS = PartitionOptions(bucket_bytes=1 << 19, shard_bytes=1 << 17)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    balance: PartitionOptions = _DEFAULT_PARTITION_OPTIONS,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also starts earlier in the corpus.

    An earlier occurrence has a smaller document id, or a smaller offset in the same document, and may
    overlap the later one. Matching uses the original input and never crosses document boundaries.

    Returns ``doc_id``, the ``kept`` bytes (binary, since a removal may split a character), the maximal
    removed ``spans``, ``n_bytes`` and ``n_removed``. Null text is treated as empty, and text shorter than
    ``length`` is unchanged. Rows are deduplicated with ``deduplicate_by_id``, extra columns are ignored, and
    empty input yields no rows.
    """

    def match_bucket(pieces: list[Piece]) -> Iterator[Span]:
        return match_pieces(pieces, length, balance.shard_bytes)

    def remove_bytes(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            texts = TextBuffer(chunk["text"])
            starts, ends = get_buffer_spans(chunk, texts)
            starts, ends = (
                starts[ends - starts >= length],
                ends[ends - starts >= length],
            )
            n_removed = group_sums(ends - starts, np.searchsorted(starts, texts.bounds))
            yield chunk["doc_id"], *remove_spans(texts, starts, ends), np.diff(
                texts.bounds
            ) - 1, n_removed

    docs = deduplicate_by_id(select_id_and_text(docs)).withColumn(
        "text", F.col("text").cast("binary")
    )
    schema = "doc_id long, kept binary, spans array<struct<start: long, end: long>>, n_bytes long, n_removed long"
    return map_batches(
        find_repeated_spans(
            docs, WindowOptions(length, of_words=False), match_bucket, balance
        ),
        remove_bytes,
        schema,
    )


def match_pieces(pieces: list[Piece], length: int, shard_bytes: int) -> Iterator[Span]:
    """Return the duplicate spans in sorted pieces."""
    doc_ids, starts, texts = zip(*pieces)
    text, bounds = b"".join(texts), lengths_to_offsets([len(text) for text in texts])
    substrings = sliding_window_view(np.frombuffer(text, np.uint8), length)
    is_start = np.zeros(len(text), dtype=bool)
    is_start[concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)] = True

    merged = np.empty(0, dtype=np.int64)
    for low, high in pairwise(
        [*bounds[:-1][mark_run_starts(bounds[:-1] // shard_bytes)], len(text)]
    ):
        merged = merge_sorted(
            substrings,
            merged,
            low + _find_first_occurrences(text[low:high], is_start[low:high], length),
        )
    is_start[merged] = False

    duplicates = np.flatnonzero(is_start)
    piece_indices = np.searchsorted(bounds, duplicates, side="right") - 1
    is_run_start = mark_run_starts(
        duplicates - np.arange(len(duplicates)) + piece_indices
    )
    offsets = duplicates - bounds[piece_indices] + np.array(starts)[piece_indices]
    ends = offsets[np.roll(is_run_start, -1)] + length
    return zip(
        np.array(doc_ids)[piece_indices[is_run_start]].tolist(),
        offsets[is_run_start].tolist(),
        ends.tolist(),
    )


def _find_first_occurrences(
    shard: bytes, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the first offset marked in ``is_start`` for each distinct substring, in lexicographic order."""
    suffix_array = build_suffix_array(shard)
    group_ids = np.cumsum(build_lcp_array(shard, suffix_array, length) < length)
    is_valid = is_start[suffix_array]
    return np.minimum.reduceat(
        suffix_array[is_valid], np.flatnonzero(mark_run_starts(group_ids[is_valid]))
    )
