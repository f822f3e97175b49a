"""Chosen-path trees (Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018).

Each node selects a minwise token by its own hash, and branches its documents by their value of that
token. Similar sets tend to take the same path, and a node that has become small is a leaf. A node that
is still large forks into independent paths, which makes up for the pairs that deeper levels separate.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.llm.corpus import hint_shuffle_join
from shelfshift.llm.shingles import TOKENS
from shelfshift.operators.joins import skew_join

# Nodes are counted after these numbers of further levels, since each count costs a shuffle.
_STRIDES = (4, 3, 3)
_BRANCHING_FACTOR = 2

# Writes an intermediate table under a label, and reads it back.
Materializer = Callable[[DataFrame, str], DataFrame]


def trees_for_recall(similarity: float, recall: float) -> int:
    """How many trees bring two sets of that similarity into one leaf that surely, even at the greatest depth."""

    def stay_together(agreement: float) -> float:
        below = 1.0
        for levels in reversed(_STRIDES[1:]):
            below = 1 - (1 - agreement**levels * below) ** _BRANCHING_FACTOR
        return agreement ** _STRIDES[0] * below

    # All trees draw on the same tokens, so the number of those that agree is drawn only once.
    cases = [
        (
            math.comb(TOKENS, same)
            * similarity**same
            * (1 - similarity) ** (TOKENS - same),
            stay_together(same / TOKENS),
        )
        for same in range(TOKENS + 1)
    ]
    return next(
        trees
        for trees in count(1)
        if sum(odds * (1 - stay) ** trees for odds, stay in cases) <= 1 - recall
    )


def build_top_nodes(sketches: DataFrame, trees: int, seed: int) -> DataFrame:
    """``node``, its ``size`` and ``doc_id`` after the trees' first levels, for nodes of two members or more."""
    return _split_nodes(
        sketches.withColumn("node", F.lit(seed).cast("long")), trees, _STRIDES[0]
    )


def filter_multi_component_nodes(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """The members of nodes that hold several components: with their own, and the largest as ``main``."""
    members = members.select("node", "size", "doc_id").join(
        hint_shuffle_join(components), "doc_id"
    )
    counts = members.groupBy("node", "size", F.col("component").alias("main")).agg(
        F.count("*").alias("main_size")
    )
    largest = (
        counts.filter("main_size < size")
        .groupBy("node")
        .agg(F.max(F.struct("main_size", "main")).alias("top"))
    )
    return skew_join(
        members, hint_shuffle_join(largest.select("node", "top.*")), ["node"]
    )


def build_leaves(
    members: DataFrame,
    components: DataFrame,
    sketches: DataFrame,
    leaf_size: int,
    store: Materializer,
) -> DataFrame:
    """Branch the ``top_nodes`` on until they are small, and return the leaves as ``mixed_nodes``.

    Members of a node's main component are never compared with each other, so only the others count
    towards ``leaf_size``. Documents that are still together at the greatest depth are too much alike for
    branching to part them, and form a leaf of any size.
    """
    members = store(filter_multi_component_nodes(members, components), "nodes")
    is_large = F.expr("size - main_size") > leaf_size
    found = []
    for levels in _STRIDES[1:]:
        if members.filter(is_large).isEmpty():
            break
        found.append(members.filter(~is_large))
        parents = members.filter(is_large).join(hint_shuffle_join(sketches), "doc_id")
        children = store(_split_nodes(parents, _BRANCHING_FACTOR, levels), "children")
        members = store(filter_multi_component_nodes(children, components), "nodes")
    return reduce(DataFrame.unionByName, found, members)


def _split_nodes(members: DataFrame, forks: int, levels: int) -> DataFrame:
    paths = members.selectExpr(
        "doc_id", "tokens", "node", f"explode(sequence(1, {forks})) AS fork"
    )
    step = (
        f"(at, level) -> xxhash64(at, substr(tokens, int(pmod(at, {TOKENS})) + 1, 1))"
    )
    # Were the node nullable, the join would add a filter that walks the path a second time.
    node = (
        f"coalesce(aggregate(sequence(1, {levels}), xxhash64(node, fork), {step}), 0)"
    )
    children = paths.selectExpr("doc_id", f"{node} AS node")
    sizes = children.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
    return skew_join(children, hint_shuffle_join(sizes), ["node"])
