"""Connected components and Markov chain iteration over edge tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize

# Planning a longer chain of joins costs more than materializing an intermediate result.
_STEPS_PER_PLAN = 4


def connected_components(
    nodes: DataFrame, node_column: str, raw_edges: DataFrame, label_column: str
) -> DataFrame:
    """Add ``label_column`` to ``nodes``, holding the smallest id in each node's connected component.

    ``raw_edges`` has two columns of bigint ids, in either order. Each iteration merges every node into the
    member of its neighbourhood with the smallest hash (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Reseeding the hash each iteration shrinks the graph by a constant
    factor regardless of id order, so even a long chain converges in O(log n) iterations.
    """
    edges = _normalize_edges(raw_edges.toDF("a", "b"))
    mappings = []
    while not edges.isEmpty():
        mapping = _merge_into_neighbour(edges, seed=len(mappings))
        mappings.append(mapping)
        partially_mapped = skew_join(edges, mapping.toDF("a", "new_a"), ["a"])
        mapped = skew_join(partially_mapped, mapping.toDF("b", "new_b"), ["b"])
        edges = _normalize_edges(mapped.selectExpr("new_a AS a", "new_b AS b"))
    if not mappings:
        return nodes.withColumn(label_column, F.col(node_column))

    # Compose the mappings in reverse, smallest first, so that each iteration's nodes are processed only once.
    roots = mappings.pop()
    for mapping in reversed(mappings):
        with_roots = skew_join(
            mapping, roots.toDF("target", "root"), ["target"], "left"
        )
        roots = with_roots.selectExpr("node", "coalesce(root, target) AS target")
    roots = materialize(roots, "components")
    min_ids = roots.groupBy("target").agg(F.min("node").alias(label_column))
    labels = skew_join(roots, min_ids, ["target"]).select(
        F.col("node").alias(node_column), label_column
    )
    return skew_join(nodes, labels, [node_column], "left").withColumn(
        label_column, F.coalesce(label_column, node_column)
    )


def _normalize_edges(raw_edges: DataFrame) -> DataFrame:
    edges = (
        raw_edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return materialize(edges, "edges")


def _merge_into_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS target")
    )


def compute_markov_shares(
    transitions: DataFrame, group_keys: Sequence[str], steps: Sequence[int]
) -> DataFrame:
    """Compute each state's share after the given step counts, starting from a uniform distribution per group.

    ``transitions`` has the group keys, ``state``, ``next_state`` and ``probability``. States with no outgoing
    transitions are absorbing. Returns the group keys, ``state`` and one ``share_<n>`` column per requested step.
    """
    keys = [*group_keys, "state"]
    endpoints = transitions.selectExpr(
        *group_keys, "stack(2, state, true, next_state, false) AS (state, is_left)"
    )
    states = endpoints.groupBy(*keys).agg(F.max("is_left").alias("is_left"))
    # Give every state a self-loop (weight 1 if absorbing, otherwise 0) so that the joins do not drop any.
    self_loops = states.selectExpr(
        *keys, "state AS next_state", "if(is_left, 0D, 1D) AS probability"
    )
    transition_matrix = materialize(
        transitions.select(*self_loops.columns).unionByName(self_loops), "moves"
    )

    states = transition_matrix.select(*keys).distinct()
    shares = skew_join(
        states,
        states.groupBy(*group_keys).agg((1 / F.count("*")).alias("share")),
        group_keys,
    )
    result = states
    for step in range(1, max(steps) + 1):
        by_next_state = skew_join(transition_matrix, shares, keys).groupBy(
            *group_keys, F.col("next_state").alias("state")
        )
        shares = by_next_state.agg(F.expr("sum(share * probability) AS share"))
        if step in steps or step % _STEPS_PER_PLAN == 0:
            shares = materialize(shares, "shares")
        if step in steps:
            result = result.join(
                shares.withColumnRenamed("share", f"share_{step}"), keys
            )
    return result
