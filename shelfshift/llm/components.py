"""Distributed connected components for documents, without collecting all edges on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.llm.arrays import mix_hash64
from shelfshift.llm.corpus import Batches, Columns, map_batches, hint_shuffle_join
from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize

_MAX_BUFFERED_BATCHES = 100


def merge_components(
    members: DataFrame, edges: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Assign ``members`` of linked components one ``component`` ID, chosen arbitrarily from their existing IDs.

    ``edges`` is a materialized DataFrame of component ID pairs. In each iteration, every task finds the
    connected components of its local edges, rooted at the node with the smallest hash, and the edges are
    then contracted. Reseeding the hash each iteration shrinks even a long chain by a constant factor.
    """
    edges = edges.toDF("a", "b")
    for seed in count():
        if not (num_partitions := math.ceil(edges.count() / links_per_task)):
            return members
        candidate_roots = _find_local_roots(edges.coalesce(num_partitions), seed)
        root_mapping = materialize(
            candidate_roots.groupBy("node")
            .agg(F.min_by("root", "draw"))
            .coalesce(num_partitions),
            "merges",
        )
        members = _remap_component_ids(members, "component", root_mapping)
        contracted = _remap_component_ids(
            _remap_component_ids(edges, "a", root_mapping), "b", root_mapping
        ).filter("a <> b")
        edges = materialize(contracted.distinct().coalesce(num_partitions), "links")


def _remap_component_ids(
    df: DataFrame, column: str, root_mapping: DataFrame
) -> DataFrame:
    joined = skew_join(
        df, hint_shuffle_join(root_mapping.toDF(column, "target")), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    def iter_local_roots(batches: Batches) -> Iterator[Columns]:
        for batch_group in batched(batches, _MAX_BUFFERED_BATCHES):
            nodes, endpoints = np.unique(
                np.array(pa.Table.from_batches(batch_group).columns),
                return_inverse=True,
            )
            hashes = mix_hash64(
                mix_hash64(nodes.view(np.uint64)) + np.uint64(seed)
            ).view(np.int64)
            order = hashes.argsort()
            roots = order[
                _label_connected_components(*order.argsort()[endpoints], len(nodes))
            ]
            yield nodes[order], nodes[roots], hashes[roots]

    return map_batches(edges, iter_local_roots, "node long, root long, draw long")


def _label_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node index in its component, using union-find with path compression."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
