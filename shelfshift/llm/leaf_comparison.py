"""Generate candidate pairs for verification by comparing sketches pairwise within each leaf."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.llm.arrays import (
    concat_column_bytes,
    iter_weighted_slices,
    concat_ranges,
    mark_run_starts,
)
from shelfshift.llm.corpus import Batches, Columns, map_batches, hint_shuffle_join
from shelfshift.llm.shingles import TOKENS

PAIR_COLUMNS = ("component", "other_component", "doubt", "doc_id", "other_id")

# Prune a pair if its token match rate is more than this many standard deviations below the similarity threshold.
_SKETCH_MARGIN = 4.5
_MEMBERS_AT_ONCE, _PAIRS_AT_ONCE = 4096, 50_000
# A tile of the main component is not compared with itself, so it may be this many times as large.
_PURE_TILE_FACTOR = 4


class ComparisonBudget(NamedTuple):
    """Per-pass limits: candidate ``pairs`` per component, and the maximum distance between compared ``tiles``."""

    pairs: int
    tiles: int


def compare_leaves(
    members: DataFrame,
    sketches: DataFrame,
    threshold_pct: int,
    tile_size: int,
    budget: ComparisonBudget,
) -> DataFrame:
    """Find pairs within each leaf that are in different components and whose similarity may reach ``threshold_pct``.

    ``members`` has each leaf's ``node``, ``size``, largest component ``main`` and ``main_size``, and its members'
    ``doc_id`` and ``component``. Large leaves are split into tiles.

    The result has two kinds of rows. Pair rows have the ``PAIR_COLUMNS`` and ``attempt``, the pair's rank among
    candidates for the same two components. Each task emits at most one pair over budget per component, so that
    callers can detect truncation. Node rows identify a ``node`` that contains a candidate pair, or that
    ``is_partial`` because some of its tiles were not compared with each other.
    """

    def generate_candidates(batches: Batches) -> Iterator[Columns]:
        buffer = [np.empty((len(PAIR_COLUMNS), 0), dtype=np.int64)]
        for cells in _split_cell_batches(batches):
            is_unresolved = cells["is_partial"].to_numpy(zero_copy_only=False)
            for cell_ids, pairs in _iter_candidate_pairs(
                cells, threshold_pct, budget.pairs + 1
            ):
                is_unresolved[cell_ids] = True
                buffer.append(_select_top_pairs([pairs], budget.pairs + 1)[:-1])
                if sum(chunk.shape[1] for chunk in buffer) > 2 * _PAIRS_AT_ONCE:
                    top_pairs = _select_top_pairs(buffer, budget.pairs + 1)
                    buffer = [top_pairs[:-1, :_PAIRS_AT_ONCE]]
                    yield _pairs_to_columns(top_pairs[:, _PAIRS_AT_ONCE:])
            nodes = cells.filter(is_unresolved)
            yield *[pa.nulls(nodes.num_rows)] * (len(PAIR_COLUMNS) + 1), nodes[
                "node"
            ], nodes["is_partial"]
        yield _pairs_to_columns(_select_top_pairs(buffer, budget.pairs + 1))

    schema = (
        ", ".join(f"{name} long" for name in (*PAIR_COLUMNS, "attempt", "node"))
        + ", is_partial boolean"
    )
    return map_batches(
        _build_cells(members, sketches, tile_size, budget.tiles),
        generate_candidates,
        schema,
    )


def _build_cells(
    members: DataFrame, sketches: DataFrame, tile_size: int, max_distance: int
) -> DataFrame:
    """Build one row (cell) per tile or pair of tiles to compare, with the members' sketches.

    Members of the main component do not need to be compared with each other, so they go into separate
    ``pure`` tiles, numbered after the ``mixed`` ones.
    """
    n_pure_expr = (
        f"if(size > {tile_size}, ceil(main_size / {_PURE_TILE_FACTOR * tile_size}), 0)"
    )
    tile_count_exprs = (
        f"ceil((size - main_size) / {tile_size}) AS mixed",
        f"{n_pure_expr} AS pure",
    )
    hash_expr = "xxhash64(doc_id, node)"
    tile_expr = f"if(pure > 0 AND is_main, mixed + pmod({hash_expr}, pure), pmod({hash_expr}, mixed)) AS tile"
    tiled = members.selectExpr(
        "*", "component <=> main AS is_main", *tile_count_exprs
    ).selectExpr("*", tile_expr)
    last_tile_expr = (
        f"least(tile + {max_distance}, mixed + if(tile < mixed, pure, 0) - 1) AS last"
    )
    tiled = tiled.selectExpr(
        "*", f"greatest(tile - {max_distance}, 0) AS first", last_tile_expr
    ).filter("first <= last")
    replicated = tiled.join(hint_shuffle_join(sketches), "doc_id").selectExpr(
        "*", "explode(sequence(first, last)) AS other"
    )
    grouped = replicated.groupBy(
        "node",
        F.least("tile", "other").alias("low"),
        F.greatest("tile", "other").alias("high"),
    )
    member = F.expr(
        "struct(tile <= other AS asks, doc_id, component, is_main, n_shingles, tokens, parity)"
    )
    is_partial = F.expr(f"max(mixed + pure) - 1 > {max_distance} AS is_partial")
    cells = grouped.agg(
        F.sort_array(F.collect_list(member)).alias("members"), is_partial
    )
    return cells.selectExpr(
        "node", "low = high AS is_one_tile", "is_partial", "members"
    )


def _split_cell_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start, stop in iter_weighted_slices(
            batch["members"].value_lengths().to_numpy(), _MEMBERS_AT_ONCE
        ):
            yield batch[start:stop]


def _iter_candidate_pairs(
    cells: pa.RecordBatch, threshold_pct: int, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cell indices and ``PAIR_COLUMNS`` of pairs that pass the sketch filters, at most ``limit`` per member.

    In a single-tile cell, each member is compared with those before it. In a two-tile cell, one tile probes the other.
    """
    cell_ids = cells["members"].value_parent_indices().to_numpy()
    *scalar_columns, tokens, parity = cells["members"].flatten().flatten()
    is_probe, doc_ids, components, is_main, sizes = (
        column.to_numpy(zero_copy_only=False) for column in scalar_columns
    )
    tokens = np.frombuffer(concat_column_bytes(tokens)[0], np.uint8).reshape(
        len(doc_ids), -1
    )
    parity = np.frombuffer(concat_column_bytes(parity)[0], np.uint64).reshape(
        len(doc_ids), -1
    )
    cell_starts = np.searchsorted(cell_ids, cell_ids)
    n_targets = np.bincount(cell_ids[~is_probe], minlength=cells.num_rows)[cell_ids]
    is_one_tile = cells["is_one_tile"].to_numpy(zero_copy_only=False)[cell_ids]
    n_comparisons = np.where(
        is_one_tile, np.arange(len(doc_ids)) - cell_starts, n_targets * is_probe
    )
    threshold = threshold_pct / 100
    max_mismatch_rate = (
        1 - threshold + _SKETCH_MARGIN * math.sqrt(threshold * (1 - threshold) / TOKENS)
    )

    for start, stop in iter_weighted_slices(n_comparisons, _PAIRS_AT_ONCE):
        probes = np.arange(start, stop)
        a = np.repeat(probes, n_comparisons[probes])
        b = concat_ranges(cell_starts[probes], n_comparisons[probes])
        a, b = np.compress(components[a] != components[b], [a, b], axis=1)
        hamming_distance = np.bitwise_count(
            parity.take(a, axis=0) ^ parity.take(b, axis=0)
        ).sum(axis=1, dtype=np.int16)
        min_sym_diff = np.maximum(hamming_distance, abs(sizes[a] - sizes[b]))
        total_size = sizes[a] + sizes[b]
        may_match = min_sym_diff * (100 + threshold_pct) <= total_size * (
            100 - threshold_pct
        )
        a, b, min_sym_diff, total_size = np.compress(
            may_match, [a, b, min_sym_diff, total_size], axis=1
        )
        mismatch_rate = (tokens.take(a, axis=0) != tokens.take(b, axis=0)).sum(
            axis=1, dtype=np.int16
        ) / TOKENS
        distance = (1000 * (mismatch_rate + 4 * min_sym_diff / total_size)).astype(
            np.int64
        )
        a, b, distance = np.compress(
            mismatch_rate <= max_mismatch_rate, [a, b, distance], axis=1
        )
        # Count the pair against the non-main component, or the main one would need budget for all the others.
        a, b = np.where(is_main[a], [b, a], [a, b])
        # Each pair occurs once here, so a member's top candidates can be selected without deduplicating first.
        order = (a * (distance.max(initial=0) + 1) + distance).argsort(kind="stable")
        a, b, distance = np.take(
            [a, b, distance],
            order[_positions_within_runs(mark_run_starts(a[order])) < limit],
            axis=1,
        )
        yield cell_ids[a], np.array(
            [components[a], components[b], distance, doc_ids[a], doc_ids[b]]
        )


def _select_top_pairs(chunks: list[np.ndarray], limit: int) -> np.ndarray:
    """Return each component's top ``limit`` distinct pairs with their attempt number, ordered by attempt, then distance."""
    pairs = np.hstack(chunks)
    pairs = pairs[:, np.lexsort(pairs[::-1])]
    pairs = pairs[:, mark_run_starts(pairs[-2]) | mark_run_starts(pairs[-1])]
    component, other_component, distance = pairs[:3]
    attempt = _positions_within_runs(
        mark_run_starts(component) | mark_run_starts(other_component)
    )
    order = np.lexsort((distance, attempt, component))
    return np.vstack([pairs, attempt])[
        :, order[_positions_within_runs(mark_run_starts(component)) < limit]
    ]


def _positions_within_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(indices * is_run_start)


def _pairs_to_columns(pairs: np.ndarray) -> Columns:
    return *pairs, *[pa.nulls(pairs.shape[1])] * 2
