"""Partition the search for duplicate windows across tasks without missing any duplicates.

Comparing all pairs of corpus shards is quadratic. Instead, each window is keyed by an *anchor* (minimizer),
the minimum hash of its n-grams, which identical windows share regardless of position. Adjacent windows
usually have the same anchor and are shuffled together as one *piece* of text. A piece with a unique anchor
contains no duplicates; the rest are partitioned by anchor into buckets, which are searched independently.
Hashes therefore determine only where text is compared, not whether it is equal.

Three measures prevent a frequent passage from causing task skew. Exact duplicate documents are excluded
first. Identical pieces are deduplicated within each batch before the shuffle. Finally, when an anchor occurs
in many distinct pieces, each of its windows is keyed by its own hash instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfshift.llm.arrays import (
    merge_ranges,
    generate_odd_constants,
    find_sorted_positions,
    concat_ranges,
    mark_run_starts,
    mix_hash64,
    window_hashes,
    window_minima,
)
from shelfshift.llm.corpus import Batches, Columns, map_batches, iter_text_chunks
from shelfshift.llm.words import TextBuffer
from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize

_BYTE_HASHES = generate_odd_constants(256)
_BLOCK_WINDOWS, _BATCH_BYTES = 1 << 15, 1 << 22
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_NO_ANCHORS = np.empty(0, dtype=np.int64)


class Piece(NamedTuple):
    """Consecutive windows of a document, beginning at byte offset ``start``. Pieces sort in corpus order."""

    doc_id: int
    start: int
    text: bytes


class PieceRanges(NamedTuple):
    """Anchors and byte ranges of the pieces in a text buffer, ordered by position."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


Span = tuple[int, int, int]
Matcher = Callable[[list[Piece]], Iterable[Span]]
Prefilter = Callable[[np.ndarray, TextBuffer, PieceRanges], np.ndarray]


@dataclass(frozen=True)
class PartitionOptions:
    """Partitioning and skew-handling settings. They do not affect results.

    A bucket holds about ``bucket_bytes`` of pieces, indexed in shards of about ``shard_bytes``. Skew is
    detected by sampling a ``sample_share`` fraction of the documents, with a minimum of about ``sample_floor``.
    Anchors with at least ``crowd`` distinct sampled pieces are split, up to the top ``max_crowded`` by that count.
    """

    bucket_bytes: int = 1 << 20
    shard_bytes: int = 1 << 18
    sample_share: float = 0.02
    sample_floor: int = 1000
    crowd: int = 32
    max_crowded: int = 1 << 20


@dataclass(frozen=True)
class WindowOptions:
    """Sliding window settings. ``length`` is in words if ``of_words`` is set, otherwise in bytes."""

    length: int
    of_words: bool

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a window must not be empty")

    def cut(
        self, texts: TextBuffer, skewed_anchors: np.ndarray = _NO_ANCHORS
    ) -> PieceRanges:
        """Split texts so that each window belongs to exactly one piece. ``skewed_anchors`` must be sorted."""
        if self.of_words:
            words = texts.words()
            tokens = texts.hashes(words.starts, words.ends)
            starts = words.bounds[:-1]
            ends = words.bounds[1:]
        else:
            tokens = texts.data
            starts = texts.bounds[:-1]
            ends = texts.bounds[1:] - 1
        bounds = np.column_stack(
            [starts, np.maximum(starts, ends - self.length + 1)]
        ).ravel()
        blocks = [np.empty((3, 0), dtype=np.int64)]
        for offset in range(0, len(tokens) - self.length + 1, _BLOCK_WINDOWS):
            block = tokens[offset : offset + _BLOCK_WINDOWS + self.length - 1]
            pieces = self._cut_block(
                block if self.of_words else _BYTE_HASHES.take(block),
                bounds - offset,
                skewed_anchors,
            )
            blocks.append(pieces + [[0], [offset], [offset]])
        anchors, first, last = np.concatenate(blocks, axis=1)
        return (
            PieceRanges(anchors, words.starts[first], words.ends[last])
            if self.of_words
            else PieceRanges(anchors, first, last + 1)
        )

    def _cut_block(
        self, hashes: np.ndarray, bounds: np.ndarray, skewed_anchors: np.ndarray
    ) -> np.ndarray:
        """Return each piece's anchor and first and last token index.

        ``bounds`` holds the flattened [start, end) ranges of valid window start positions.
        """
        ngram_size = max(1, self.length * 2 // 5)
        ngram_hashes = window_hashes(hashes, ngram_size)
        # Storing the position in the low bits breaks ties leftmost, so identical windows get the same minimizer.
        minimizers = window_minima(
            ngram_hashes & ~_LOW_32_MASK
            | np.arange(len(ngram_hashes), dtype=np.uint64),
            self.length - ngram_size + 1,
        )
        is_start = mark_run_starts(minimizers)
        is_start[bounds[(bounds >= 0) & (bounds < len(minimizers))]] = True
        starts = np.flatnonzero(is_start)
        in_text = np.searchsorted(bounds, starts, side="right") % 2 == 1
        starts, window_counts = (
            starts[in_text],
            np.diff(starts, append=len(minimizers))[in_text],
        )
        anchors = ngram_hashes[minimizers[starts] & _LOW_32_MASK].view(np.int64)
        pieces = np.array([anchors, starts, starts + window_counts + self.length - 2])

        is_skewed = find_sorted_positions(skewed_anchors, anchors) >= 0
        skewed_starts = concat_ranges(starts[is_skewed], window_counts[is_skewed])
        window_keys = ngram_hashes[skewed_starts + self.length - ngram_size]
        for shift in range(0, self.length - ngram_size, ngram_size):
            window_keys = mix_hash64(window_keys) + ngram_hashes[skewed_starts + shift]
        pieces = np.hstack(
            [
                pieces[:, ~is_skewed],
                [
                    window_keys.view(np.int64),
                    skewed_starts,
                    skewed_starts + self.length - 1,
                ],
            ]
        )
        return pieces[:, pieces[1].argsort()]


def sample_pieces(
    docs: DataFrame, windows: WindowOptions, options: PartitionOptions
) -> DataFrame:
    """Return ``anchor``, ``doc_id``, ``start`` and ``text`` for each piece of a document sample, for job planning."""

    def extract_pieces(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            texts = TextBuffer(chunk["text"])
            ranges = windows.cut(texts)
            ids, starts, _ = _to_document_spans(
                chunk["doc_id"].to_numpy(), texts, ranges.starts, ranges.ends
            )
            yield ranges.anchors, ids, starts, [
                texts.raw[start:end]
                for start, end in zip(ranges.starts.tolist(), ranges.ends.tolist())
            ]

    fraction = min(
        1.0, max(options.sample_share, options.sample_floor / max(docs.count(), 1))
    )
    return map_batches(
        docs.sample(fraction, seed=0),
        extract_pieces,
        "anchor long, doc_id long, start int, text binary",
    )


def find_repeated_spans(
    docs: DataFrame,
    windows: WindowOptions,
    matcher: Matcher,
    options: PartitionOptions,
    prefilter: Prefilter | None = None,
) -> DataFrame:
    """Add a ``spans`` column with the byte ranges of windows seen earlier in the corpus. Ranges may overlap.

    ``docs`` must have a unique ``doc_id`` and a binary ``text``. ``matcher`` finds the ranges in a bucket's
    sorted pieces. ``prefilter`` can flag fully duplicated pieces on the map side to avoid shuffling them.
    An exact duplicate of an earlier document gets a single range, even if it is shorter than a window.
    """

    def attach_texts(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            texts, doc_indices = (
                chunk["text"].to_pylist(),
                chunk["pieces"].value_parent_indices(),
            )
            anchors, starts, lengths = chunk["pieces"].flatten().flatten()
            locations = zip(
                *(
                    column.to_numpy().tolist()
                    for column in (doc_indices, starts, lengths)
                )
            )
            piece_texts = [
                texts[row][start : start + length] if length > 0 else None
                for row, start, length in locations
            ]
            yield anchors, chunk["doc_id"].take(
                doc_indices
            ), starts, lengths, piece_texts

    def search_buckets(batches: Batches) -> Iterator[Columns]:
        for pieces, known_spans in _iter_buckets(batches, options.bucket_bytes):
            if spans := [*known_spans, *(matcher(sorted(pieces)) if pieces else ())]:
                yield list(zip(*spans))

    duplicates = _find_exact_duplicates(docs)
    skewed_anchors = _find_skewed_anchors(
        sample_pieces(docs, windows, options), options
    )
    pieces = _cut(
        docs.join(duplicates, "doc_id", "left_anti"), windows, skewed_anchors, prefilter
    )
    anchor_count = F.count("*").over(Window.partitionBy("anchor"))
    candidates = pieces.withColumn("peers", anchor_count).filter(
        "peers > 1 OR length < 0"
    )
    candidates_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "length")).alias("pieces")
    )
    texts = map_batches(
        docs.join(candidates_by_doc, "doc_id"),
        attach_texts,
        f"{_LOCATION_SCHEMA}, text binary",
    )
    by_anchor = texts.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "start"
    )
    spans = map_batches(
        by_anchor, search_buckets, "doc_id long, start int, end int"
    ).unionByName(duplicates)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return docs.join(spans_by_doc, "doc_id", "left")


def get_buffer_spans(
    chunk: pa.RecordBatch, texts: TextBuffer
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a chunk's per-document ``spans`` to sorted, merged buffer ranges."""
    doc_offsets = texts.bounds[chunk["spans"].value_parent_indices().to_numpy()]
    starts, ends = (
        doc_offsets + column.to_numpy() for column in chunk["spans"].flatten().flatten()
    )
    order = starts.argsort()
    return merge_ranges(starts[order], ends[order])


def remove_spans(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove disjoint buffer ranges, returning each remaining text and its document-relative removed spans."""
    keep_mask = np.ones(len(texts.data), dtype=bool)
    keep_mask[texts.bounds[1:] - 1] = False
    for start, end in zip(starts.tolist(), ends.tolist()):
        keep_mask[start:end] = False
    bounds = np.searchsorted(starts, texts.bounds)
    offsets = (
        texts.bounds
        - np.append(0, np.cumsum(ends - starts))[bounds]
        - np.arange(len(bounds))
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(texts.data[keep_mask]),
    ]
    doc_offsets = np.repeat(texts.bounds[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, buffers
    ), pa.ListArray.from_arrays(bounds, spans)


# A negative length marks a known duplicate range. Its anchor only distributes such rows across partitions.
_LOCATION_SCHEMA = "anchor long, doc_id long, start int, length int"


def _cut(
    docs: DataFrame,
    windows: WindowOptions,
    skewed_anchors: np.ndarray,
    prefilter: Prefilter | None,
) -> DataFrame:
    def locate_pieces(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches, _BATCH_BYTES):
            chunk = chunk.sort_by("doc_id")
            ids = chunk["doc_id"].to_numpy()
            texts = TextBuffer(chunk["text"])
            ranges = windows.cut(texts, skewed_anchors)
            is_duplicate = _mark_duplicate_pieces(texts, ranges)
            if prefilter:
                is_duplicate |= prefilter(ids, texts, ranges)
            yield ranges.anchors[~is_duplicate], *_to_document_spans(
                ids, texts, ranges.starts[~is_duplicate], ranges.ends[~is_duplicate]
            )
            span_doc_ids, starts, lengths = _to_document_spans(
                ids,
                texts,
                *merge_ranges(ranges.starts[is_duplicate], ranges.ends[is_duplicate]),
            )
            yield span_doc_ids, span_doc_ids, starts, -lengths

    return map_batches(docs, locate_pieces, _LOCATION_SCHEMA)


def _to_document_spans(
    ids: np.ndarray, texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert buffer ranges to document ids, document-relative start offsets and lengths."""
    doc_indices = np.searchsorted(texts.bounds, starts, side="right") - 1
    return ids[doc_indices], starts - texts.bounds[doc_indices], ends - starts


def _mark_duplicate_pieces(texts: TextBuffer, ranges: PieceRanges) -> np.ndarray:
    _, inverse, counts = np.unique(
        ranges.anchors, return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(counts[inverse] > 1)
    first_start: dict[bytes, int] = {}
    spans = zip(ranges.starts[candidates].tolist(), ranges.ends[candidates].tolist())
    is_duplicate = np.zeros(len(inverse), dtype=bool)
    is_duplicate[candidates] = [
        first_start.setdefault(texts.raw[start:end], start) < start
        for start, end in spans
    ]
    return is_duplicate


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    digests = docs.selectExpr(
        "doc_id", "unhex(sha2(text, 256)) AS digest", "length(text) AS end"
    )
    digests = materialize(digests.filter(F.col("end") > 0), "digests")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")
    )
    duplicates = skew_join(digests, groups.filter("members > 1"), ["digest"]).filter(
        "doc_id > first"
    )
    return materialize(
        duplicates.select("doc_id", F.lit(0).alias("start"), "end"), "copies"
    )


def _find_skewed_anchors(sample: DataFrame, options: PartitionOptions) -> np.ndarray:
    distinct_counts = sample.groupBy("anchor").agg(
        F.count_distinct(F.xxhash64("text")).alias("pieces")
    )
    skewed_anchors = (
        distinct_counts.filter(F.col("pieces") >= options.crowd)
        .orderBy(F.desc("pieces"))
        .limit(options.max_crowded)
    )
    return np.sort(skewed_anchors.toArrow()["anchor"].to_numpy())


def _iter_buckets(
    batches: Batches, target_bytes: int
) -> Iterator[tuple[list[Piece], list[Span]]]:
    """Group sorted rows into buckets without splitting an anchor, yielding pieces and known duplicate spans.

    Once a bucket reaches ``target_bytes``, the remaining pieces of its last anchor are deduplicated on insert.
    """
    pieces = []
    known_spans = []
    overflow_texts = set()
    n_bytes = 0
    last_anchor = None
    for batch in batches:
        location_columns = (column.to_numpy().tolist() for column in batch.columns[:4])
        for anchor, doc_id, start, length, text in zip(
            *location_columns, batch["text"].to_pylist()
        ):
            if n_bytes >= target_bytes and anchor != last_anchor:
                yield pieces, known_spans
                pieces = []
                known_spans = []
                overflow_texts = set()
                n_bytes = 0
            last_anchor = anchor
            if text is None or text in overflow_texts:
                known_spans.append((doc_id, start, start + abs(length)))
                continue
            pieces.append(Piece(doc_id, start, text))
            n_bytes += length
            if n_bytes >= target_bytes:
                overflow_texts.add(text)
        yield [], known_spans
        known_spans = []
    yield pieces, known_spans
