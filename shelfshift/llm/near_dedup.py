"""Near-duplicate document detection using a chosen-path set similarity join.

Documents with identical shingle sets are collapsed to one representative. The representatives are partitioned
by the ``chosen_path`` trees, sketches are compared pairwise within each leaf, and the resulting candidate pairs
are verified against their full shingle sets.

A thousand near-duplicates have half a million edges, but a thousand are enough to connect them. Pairs are
therefore verified in passes: first each document's best candidates, then a growing number of those that are
still in another component, until no pair is deferred.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfshift.llm.chosen_path import (
    Materializer,
    build_leaves,
    filter_multi_component_nodes,
    build_top_nodes,
    trees_for_recall,
)
from shelfshift.llm.components import merge_components
from shelfshift.llm.corpus import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    filter_by_ids,
    deduplicate_by_id,
    hint_shuffle_join,
)
from shelfshift.llm.leaf_comparison import (
    PAIR_COLUMNS,
    ComparisonBudget,
    compare_leaves,
)
from shelfshift.llm.shingles import (
    meets_jaccard_threshold,
    build_shingle_sets,
    build_sketches,
)
from shelfshift.operators.joins import skew_join, with_group_totals
from shelfshift.scratch import materialize

# The first pass compares large nodes only within each tile. That connects most of a dense group before it is split.
_INITIAL_BUDGET = ComparisonBudget(pairs=3, tiles=0)
# The per-component pair budget grows by this factor on each pass.
_BUDGET_GROWTH_FACTOR = 32
_DOCUMENTS_PER_TASK, _BLOCK_SIDE = 8000, 128


@dataclass(frozen=True)
class SimilarityOptions:
    """Options for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. A pair exactly at the threshold shares a leaf with probability ``recall``, and more similar pairs
    with higher probability. Nodes of up to ``leaf_size`` documents are leaves.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.leaf_size < 2
            or not 30 <= self.percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "need shingle_words >= 1, leaf_size >= 2, percent from 30 to 100 and recall in (0, 1)"
            )


def find_near_duplicate_groups(
    docs: DataFrame, options: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, the component's smallest id as ``component_id``, and ``kept``, which marks
    the document with that id. Text that is null or has no words matches nothing. Rows are deduplicated with
    ``deduplicate_by_id``, extra columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    sketches = materialize(build_sketches(docs, options.shingle_words), "sketches")
    representative_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    n_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        sketches.count() // _DOCUMENTS_PER_TASK,
    )

    def coalesce_and_materialize(df: DataFrame, label: str) -> DataFrame:
        """Materialize with fewer partitions, since the session default is sized for the much larger text data."""
        return materialize(df.coalesce(n_partitions), label, free_shuffles=True)

    representatives = coalesce_and_materialize(
        sketches.join(hint_shuffle_join(representative_ids), "doc_id", "left_semi"),
        "representatives",
    )
    components = _find_connected_components(
        docs, representatives.drop("digest"), options, coalesce_and_materialize
    )
    min_ids = with_group_totals(
        hint_shuffle_join(components), ["component"], F.min("doc_id").alias("first_id")
    )
    labels = representatives.join(hint_shuffle_join(min_ids), "doc_id", "left")
    labels = labels.selectExpr("digest", "coalesce(first_id, doc_id) AS label")
    grouped = skew_join(sketches, hint_shuffle_join(labels), ["digest"], "left")
    grouped = grouped.selectExpr(
        "doc_id", "n_shingles", "coalesce(label, doc_id) AS component_id"
    )
    return grouped.withColumn("kept", F.expr("doc_id = component_id"))


def drop_near_duplicates(
    docs: DataFrame, options: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, options).filter("NOT kept").select("doc_id")
    )
    return deduplicate_by_id(docs).join(duplicate_ids, "doc_id", "left_anti")


def _find_connected_components(
    docs: DataFrame,
    sketches: DataFrame,
    options: SimilarityOptions,
    materializer: Materializer,
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for every representative with a match. Singletons may also be included."""
    threshold_pct = options.percent
    leaf_size = options.leaf_size
    budget = _INITIAL_BUDGET
    members = materializer(
        build_top_nodes(
            sketches,
            trees_for_recall(threshold_pct / 100, options.recall),
            options.seed,
        ),
        "nodes",
    )
    singletons = members.selectExpr(
        "*", "doc_id AS component", "bigint(NULL) AS main", "0 AS main_size"
    )
    candidates = materializer(
        compare_leaves(singletons, sketches, threshold_pct, leaf_size, budget),
        "proposals",
    )

    # Most nodes are small and contain no candidate pairs. Only the members of the remaining nodes are needed.
    members = skew_join(
        members,
        hint_shuffle_join(candidates.select("node").distinct()),
        ["node"],
        "left_semi",
    )
    sketches = materializer(
        sketches.join(
            hint_shuffle_join(members.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        ),
        "sketches",
    )
    components = sketches.selectExpr("doc_id", "doc_id AS component")
    docs, id_filter = filter_by_ids(docs, components)
    shingle_sets = materializer(
        build_shingle_sets(docs, options.shingle_words, id_filter), "sets"
    )
    while not candidates.isEmpty():
        pairs = (
            candidates.filter("doc_id IS NOT NULL")
            .groupBy(*PAIR_COLUMNS)
            .agg(F.min("attempt").alias("attempt"))
        )
        rank = F.row_number().over(
            Window.partitionBy("component").orderBy(
                "attempt", "doubt", "doc_id", "other_id"
            )
        )
        pairs = materializer(
            pairs.withColumn("place", rank).filter(F.col("place") <= budget.pairs + 1),
            "pairs",
        )
        edges = materializer(
            _verify_candidate_pairs(
                pairs.filter(F.col("place") <= budget.pairs),
                shingle_sets,
                threshold_pct,
            ),
            "links",
        )
        if not edges.isEmpty():
            components = materializer(merge_components(components, edges), "components")
        if (
            candidates.filter("is_partial").isEmpty()
            and pairs.filter(F.col("place") > budget.pairs).isEmpty()
        ):
            break
        if budget is _INITIAL_BUDGET:
            members = build_leaves(
                members, components, sketches, leaf_size, materializer
            )
        else:
            members = materializer(
                filter_multi_component_nodes(members, components), "nodes"
            )
        budget = ComparisonBudget(
            pairs=budget.pairs * _BUDGET_GROWTH_FACTOR,
            tiles=budget.pairs * _BUDGET_GROWTH_FACTOR,
        )
        candidates = materializer(
            compare_leaves(members, sketches, threshold_pct, leaf_size, budget),
            "proposals",
        )
    return components


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return an edge between every two components with a candidate pair that meets the Jaccard threshold.

    Edges may be duplicated. Pairs with the same ``other_component`` share many documents, so they are partitioned
    into a grid of blocks and each shingle set is shuffled once per block instead of once per pair.
    """

    def verify_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            edges = set()
            for members, candidates in zip(batch["members"], batch["pairs"]):
                doc_ids, shingle_lists = members.values.flatten()
                shingles_by_id = dict(
                    zip(
                        doc_ids.to_pylist(),
                        (shingles.values.to_numpy() for shingles in shingle_lists),
                    )
                )
                for *edge, a, b in zip(
                    *(column.to_pylist() for column in candidates.values.flatten())
                ):
                    if tuple(edge) not in edges and meets_jaccard_threshold(
                        shingles_by_id[a], shingles_by_id[b], threshold_pct
                    ):
                        edges.add(tuple(edge))
            yield np.array([*edges], dtype=np.int64).reshape(-1, 2).T

    id_cols = ("doc_id", "other_id")
    block_keys = ["other_component", "row", "column"]
    grid_dims = (
        F.ceil(F.count_distinct(id_col) / _BLOCK_SIDE).alias(f"{id_col}_parts")
        for id_col in id_cols
    )
    block_pairs = skew_join(
        pairs,
        hint_shuffle_join(pairs.groupBy("other_component").agg(*grid_dims)),
        ["other_component"],
    ).selectExpr(
        "*",
        *(
            f"pmod(xxhash64({id_col}), {id_col}_parts) AS {axis}"
            for id_col, axis in zip(id_cols, block_keys[1:])
        ),
    )
    block_docs = block_pairs.select(
        *block_keys, F.explode(F.array(*id_cols)).alias("doc_id")
    ).distinct()
    block_docs = skew_join(block_docs, hint_shuffle_join(shingle_sets), ["doc_id"])
    combined = block_docs.select(
        *block_keys, F.struct("doc_id", "shingles").alias("member")
    ).unionByName(
        block_pairs.select(
            *block_keys,
            F.struct("component", "other_component", *id_cols).alias("pair"),
        ),
        allowMissingColumns=True,
    )
    blocks = combined.groupBy(*block_keys).agg(
        F.collect_list("member").alias("members"), F.collect_list("pair").alias("pairs")
    )
    return map_batches(blocks, verify_blocks, "component long, other_component long")
