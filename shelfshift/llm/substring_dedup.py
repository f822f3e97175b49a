"""Word-level substring deduplication using suffix automata and matching statistics.

Candidate duplicate text is grouped into reference shards of bounded size, each indexed by a suffix
automaton. Streaming a text through the automaton gives the longest earlier match ending at each word.
Maximal matches that span at least one window are removed.

Shards holding the most frequent passages are broadcast, so documents are matched against them without
a shuffle. Broadcasting every shard would cost O(shards * documents), so the rest are built per bucket
(see ``pieces``), and each bucket receives only the text that can match it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import count, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.llm.arrays import group_sums, merge_ranges, find_sorted_positions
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
    PieceRanges,
    Piece,
    Prefilter,
    Span,
    WindowOptions,
    remove_spans,
    find_repeated_spans,
    sample_pieces,
    get_buffer_spans,
)
from shelfshift.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    matching_statistics,
)
from shelfshift.llm.words import WORD_PATTERN, TextBuffer

# An automaton, the (doc_id, start) of each passage it indexes, and each passage's word offset.
Shard = tuple[Automaton, list[tuple[int, int]], list[int]]

_WORDS = re.compile(WORD_PATTERN.encode())
# Maximum size of a broadcast piece, which bounds the total broadcast size in bytes.
_BROADCAST_PIECE_BYTES = 1024


def remove_repeated_words(
    docs: DataFrame,
    window: int = 50,
    balance: PartitionOptions = PartitionOptions(),
    broadcast_pieces: int = 8192,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    An earlier occurrence has a smaller document id, or a smaller offset in the same document. Matching
    uses the original input and ignores whitespace between words. The broadcast shards hold at most
    ``broadcast_pieces`` pieces of up to 1 KiB each; this setting does not affect the result.

    Returns ``doc_id``, the remaining ``text`` with whitespace preserved, the removed byte ``spans``,
    ``n_words`` and ``n_removed``. Null text is treated as empty, and text shorter than a window is unchanged.
    Rows are deduplicated with ``deduplicate_by_id``, extra columns are ignored, and empty input yields no rows.
    """

    def match_bucket(pieces: list[Piece]) -> Iterator[Span]:
        return match_pieces(pieces, window, balance.shard_bytes)

    def remove_words(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            texts = TextBuffer(chunk["text"])
            words, (starts, ends) = texts.words(), get_buffer_spans(chunk, texts)
            word_counts = np.searchsorted(words.starts, ends) - np.searchsorted(
                words.starts, starts
            )
            starts, ends, word_counts = (
                values[word_counts >= window] for values in (starts, ends, word_counts)
            )
            n_removed = group_sums(word_counts, np.searchsorted(starts, texts.bounds))
            yield chunk["doc_id"], *remove_spans(texts, starts, ends), np.diff(
                words.bounds
            ), n_removed

    docs = deduplicate_by_id(select_id_and_text(docs)).withColumn(
        "text", F.col("text").cast("binary")
    )
    window_options = WindowOptions(window, of_words=True)
    prefilter = _build_broadcast_prefilter(
        sample_pieces(docs, window_options, balance),
        window,
        balance.shard_bytes,
        broadcast_pieces,
    )
    schema = "doc_id long, text binary, spans array<struct<start: long, end: long>>, n_words long, n_removed long"
    cleaned = map_batches(
        find_repeated_spans(docs, window_options, match_bucket, balance, prefilter),
        remove_words,
        schema,
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def match_pieces(pieces: list[Piece], window: int, shard_bytes: int) -> Iterator[Span]:
    """Yield the duplicate spans in sorted pieces. A fully matched piece skips the remaining shards."""
    first_occurrences = {piece.text: piece for piece in reversed(pieces)}
    for shard in build_reference_shards(
        sorted(first_occurrences.values()), shard_bytes
    ):
        unmatched = []
        for piece in pieces[bisect_left(pieces, shard[1][0]) :]:
            matches = find_earlier_matches(shard, piece, window)
            yield from (
                (piece.doc_id, piece.start + start, piece.start + end)
                for start, end in matches
            )
            if matches != [(0, len(piece.text))]:
                unmatched.append(piece)
        pieces = unmatched


def build_reference_shards(
    passages: Iterable[Piece], shard_bytes: int
) -> Iterator[Shard]:
    """Build word-level automata over sorted passages, with separators so matches cannot cross passages."""
    words = []
    locations = []
    offsets = [0]
    n_bytes = 0
    for passage in passages:
        words += [*passage.text.split(), None]
        locations.append(passage[:2])
        offsets.append(len(words))
        n_bytes += len(passage.text)
        if n_bytes >= shard_bytes:
            yield build_automaton(words), locations, offsets
            words = []
            locations = []
            offsets = [0]
            n_bytes = 0
    if locations:
        yield build_automaton(words), locations, offsets


def find_earlier_matches(
    shard: Shard, piece: Piece, window: int
) -> list[tuple[int, int]]:
    """Return the piece's maximal byte ranges of at least ``window`` words with an earlier occurrence in the shard."""
    automaton, locations, offsets = shard
    index = bisect_left(locations, piece[:2])
    is_in_shard = index < len(locations) and locations[index] == piece[:2]
    end_limits = count(offsets[index]) if is_in_shard else repeat(offsets[index])
    lengths = matching_statistics(automaton, piece.text.split(), end_limits)
    if lengths[-1] == len(lengths):
        return [(0, len(piece.text))]
    if max(lengths) < window:
        return []
    word_spans = [word.span() for word in _WORDS.finditer(piece.text)]
    return [
        (word_spans[last - length + 1][0], word_spans[last][1])
        for last, (length, next_length) in enumerate(zip(lengths, [*lengths[1:], 0]))
        if length >= max(window, next_length)
    ]


def _build_broadcast_prefilter(
    sample: DataFrame, window: int, shard_bytes: int, max_pieces: int
) -> Prefilter:
    """Build a prefilter from broadcast automata of the most frequent pieces, using their first sampled occurrences."""
    piece_counts = sample.groupBy("anchor", "text").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start"))
    )
    rows = piece_counts.filter("copies > 1").filter(
        F.length("text") <= _BROADCAST_PIECE_BYTES
    )
    rows = rows.orderBy(F.desc("copies"), "anchor").limit(max_pieces).collect()
    passages = _merge_overlapping_pieces(
        sorted(Piece(*location, bytes(text)) for _, text, _, location in rows)
    )
    anchors = np.unique(np.array([row.anchor for row in rows], dtype=np.int64))
    shards = sample.sparkSession.sparkContext.broadcast(
        list(build_reference_shards(passages, shard_bytes))
    )

    def mark_duplicates(
        doc_ids: np.ndarray, texts: TextBuffer, piece_ranges: PieceRanges
    ) -> np.ndarray:
        """Return a mask of the pieces fully covered by a match from an earlier document."""
        may_match = find_sorted_positions(anchors, piece_ranges.anchors) >= 0
        starts, ends = merge_ranges(
            piece_ranges.starts[may_match], piece_ranges.ends[may_match]
        )
        range_doc_ids = doc_ids[np.searchsorted(texts.bounds, starts, side="right") - 1]
        is_duplicate = np.zeros(len(may_match), dtype=bool)
        for doc_id, start, end in zip(
            range_doc_ids.tolist(), starts.tolist(), ends.tolist()
        ):
            for shard in shards.value:
                for left, right in find_earlier_matches(
                    shard, Piece(doc_id, -1, texts.raw[start:end]), window
                ):
                    first = piece_ranges.starts.searchsorted(start + left)
                    is_duplicate[
                        first : piece_ranges.ends.searchsorted(
                            start + right, side="right"
                        )
                    ] = True
        return is_duplicate

    return mark_duplicates


def _merge_overlapping_pieces(pieces: list[Piece]) -> list[Piece]:
    """Merge overlapping pieces of the same document into contiguous passages."""
    passages: list[Piece] = []
    for piece in pieces:
        last = passages[-1] if passages else None
        if (
            last
            and last.doc_id == piece.doc_id
            and piece.start < last.start + len(last.text)
        ):
            passages[-1] = last._replace(
                text=last.text[: piece.start - last.start] + piece.text
            )
        else:
            passages.append(piece)
    return passages
