"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Duplicate text within a sequence teaches a model to copy, and single-source sequences make batches
imbalanced. Each bin therefore tracks its duplicate clusters and sources in bitmaps, and a document
is assigned to the fullest bin that has enough capacity and no conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.llm.corpus import Batches, Columns, map_batches
from shelfshift.llm.words import word_count
from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize

_IDENTITY_COLUMNS = ("doc_id", "text_hash", "source", "cluster", "size")
_PIECE_COLUMNS = (*_IDENTITY_COLUMNS, "copy", "start")


@dataclass(frozen=True)
class PackingOptions:
    """Per-bin limits: ``capacity`` tokens, one piece per duplicate cluster and ``per_source`` pieces per source.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, which are packed independently.
    """

    capacity: int = 2048
    per_source: int = 2
    shard_pieces: int = 4096

    def __post_init__(self) -> None:
        if min(self.capacity, self.per_source, self.shard_pieces) < 1:
            raise ValueError("capacity, per_source and shard_pieces must be positive")


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    options: PackingOptions,
) -> list[tuple[int, int]]:
    """Pack pieces in input order and return a (bin, offset) pair for each. Ties go to the lower bin index.

    Sources and clusters are small integer codes; negative codes never conflict.
    """
    open_bins: list[tuple[int, int]] = []
    cluster_bitmaps: list[int] = []
    # Each source uses ``per_source`` adjacent bits of a bin's bitmap, one per slot.
    source_bitmaps: list[int] = []
    placements = []
    for length, source, cluster in zip(lengths, sources, clusters):
        slot_mask = (
            ((1 << options.per_source) - 1) << source * options.per_source
            if source >= 0
            else 0
        )
        last_slot_bit = slot_mask & ~(slot_mask >> 1)
        cluster_bit = 1 << cluster if cluster >= 0 else 0
        for i in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            remaining, bin_index = open_bins[i]
            if not (
                source_bitmaps[bin_index] & last_slot_bit
                or cluster_bitmaps[bin_index] & cluster_bit
            ):
                del open_bins[i]
                break
        else:
            remaining = options.capacity
            bin_index = len(source_bitmaps)
            source_bitmaps.append(0)
            cluster_bitmaps.append(0)
        free_slots = slot_mask & ~source_bitmaps[bin_index]
        source_bitmaps[bin_index] |= free_slots & -free_slots
        cluster_bitmaps[bin_index] |= cluster_bit
        placements.append((bin_index, options.capacity - remaining))
        if remaining > length:
            insort(open_bins, (remaining - length, bin_index))
    return placements


def pack_documents(
    docs: DataFrame,
    options: PackingOptions = PackingOptions(),
    size: Column | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """Pack all tokens of every row into bins using best-fit decreasing.

    ``size`` is a row's token count and defaults to its word count. ``cluster`` identifies its duplicate cluster,
    such as a near-duplicate component; by default, identical texts form a cluster. A document is split only
    if it exceeds the bin capacity, into full bins and a remainder.

    Returns one row per piece: ``doc_id``, ``bin_id`` (unique per bin, not consecutive), ``bin_offset``, the
    piece's ``start`` and ``length``, the document's ``size``, ``copy``, ``source``, ``cluster`` and ``text_hash``.

    Duplicate rows are all packed and distinguished by ``copy``. Rows with a null id are packed too. A row with
    no tokens yields one piece of length 0 with a null bin. A null source or cluster never conflicts.
    Extra columns are ignored, and empty input returns no rows.
    """
    text_hash = F.xxhash64("text")
    items = docs.select(
        F.col("doc_id").cast("long"),
        text_hash.alias("text_hash"),
        F.col("source").cast("string"),
        (text_hash if cluster is None else cluster).alias("cluster"),
        (
            word_count("text")
            if size is None
            else F.greatest(size.cast("long"), F.lit(0))
        ).alias("size"),
    )
    items = materialize(
        items.groupBy(*_IDENTITY_COLUMNS).agg(F.count("*").alias("copies")), "items"
    )
    start_expr = (
        f"explode(sequence(0L, greatest(size - 1, 0), {options.capacity}L)) AS start"
    )
    pieces = _explode_copies(items, options.shard_pieces).selectExpr("*", start_expr)
    pieces = pieces.withColumn(
        "length", F.least(F.expr("size - start"), F.lit(options.capacity))
    )
    (n_pieces,) = items.agg(
        F.expr(
            f"coalesce(sum(copies * greatest(ceil(size / {options.capacity}), 1)), 0)"
        )
    ).first()
    n_shards = n_pieces // options.shard_pieces + 1

    def pack_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in _PIECE_COLUMNS),
            ]
        )
        lengths = [length for length in table["length"].to_pylist() if length]
        placements = pack_best_fit(
            lengths,
            _encode_repeated_values(table["source"]),
            _encode_repeated_values(table["cluster"]),
            options,
        )
        null_padding = [None] * (table.num_rows - len(placements))
        bin_ids = [bin_index * n_shards + key[0].as_py() for bin_index, _ in placements]
        table = table.append_column(
            "bin_id", pa.array(bin_ids + null_padding, pa.int64())
        )
        return table.append_column(
            "bin_offset",
            pa.array([offset for _, offset in placements] + null_padding, pa.int64()),
        )

    pieces = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(*_PIECE_COLUMNS), F.lit(n_shards))
    )
    schema = pieces.selectExpr(
        "*", "bigint(NULL) AS bin_id", "bigint(NULL) AS bin_offset"
    ).schema
    packed = pieces.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed.select(
        "doc_id",
        "bin_id",
        "bin_offset",
        "start",
        "length",
        "size",
        "copy",
        *_IDENTITY_COLUMNS[1:4],
    )


def assemble_sequences(docs: DataFrame, placements: DataFrame) -> DataFrame:
    """Return each bin's ordered ``doc_ids`` and ``texts`` and its ``n_words``, given word-based placements."""

    def extract_pieces(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            pieces = []
            for row in batch.to_pylist():
                words = row["text"].split()
                for span in row["cuts"]:
                    piece_bytes = b" ".join(
                        words[span["start"] : span["start"] + span["length"]]
                    )
                    pieces.append(
                        (
                            row["text_hash"],
                            span["start"],
                            piece_bytes.decode(errors="replace"),
                        )
                    )
            yield list(zip(*pieces))

    packed = placements.filter("length > 0")
    spans = packed.groupBy("text_hash").agg(
        F.collect_set(F.struct("start", "length")).alias("cuts")
    )
    texts = docs.select(
        F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary")
    )
    texts = texts.dropDuplicates(["text_hash"]).join(spans, "text_hash")
    pieces = map_batches(
        texts, extract_pieces, "text_hash long, start long, text string"
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", "text"))
    )
    by_bin = skew_join(packed, pieces, ["text_hash", "start"]).groupBy("bin_id")
    return by_bin.agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["text"].alias("texts"),
        F.sum("length").alias("n_words"),
    )


def _explode_copies(items: DataFrame, chunk_size: int) -> DataFrame:
    """Explode to one row per copy, in two stages so a heavily duplicated row is spread across tasks."""
    chunks = items.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {chunk_size}L)) AS first"
    )
    copy_expr = (
        f"explode(sequence(first, least(first + {chunk_size}, copies) - 1)) AS copy"
    )
    return chunks.repartition("doc_id", "text_hash", "first").selectExpr(
        *_IDENTITY_COLUMNS, copy_expr
    )


def _encode_repeated_values(column: pa.ChunkedArray) -> list[int]:
    """Dictionary-encode repeated values as 0-based codes, mapping nulls and values that occur once to -1."""
    codes = (
        column.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    is_repeated = np.bincount(codes) > 1
    is_repeated[0] = False
    return np.where(is_repeated, np.cumsum(is_repeated) - 1, -1)[codes].tolist()
