"""Consumer decision trees: the order in which attributes narrow down a customer's choice.

Customers rarely switch between the values of an attribute that they decide on first. Each node is
therefore split on the attribute with the highest modularity: the share of the node's switched spend
that stays within the same attribute value, minus the share expected by chance. All nodes at a given
depth, across all categories, are split in a single pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, MISSING, SKU
from shelfshift.config import TreeOptions
from shelfshift.functions.numbers import sum_cents
from shelfshift.functions.text import clean_attribute_value
from shelfshift.operators.attributes import get_attribute_names_from_map
from shelfshift.operators.dedupe import keep_first
from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize

_NODE_KEY = [CATEGORY, "node_id"]
_SPLIT_COLUMNS = ("split_attr", "stay_share", "chance_share")


def decision_tree(
    skus: DataFrame, switching_pairs: DataFrame, options: TreeOptions = TreeOptions()
) -> DataFrame:
    """Build a decision tree for each category and return one row per node.

    ``skus`` contains each SKU's ``attributes`` map and ``sale_amount``; ``switching_pairs`` contains the
    adjusted pairs. A node holds the SKUs of its parent whose ``attr_name`` attribute equals ``attr_value``.
    ``split_attr``, ``stay_share`` and ``chance_share`` describe the node's split and are null for leaves.
    """
    members = materialize(_build_root_members(skus), "tree-skus")
    flows = _build_root_flows(switching_pairs, members)
    levels = []
    for depth in range(options.max_depth):
        flows = materialize(flows, "tree-flows", compact=True)
        splits = materialize(_find_best_splits(flows, options), "tree-splits")
        members = skew_join(members, splits, _NODE_KEY, "left").withColumn(
            "split_attr", F.expr("names[slot]")
        )
        levels.append(_aggregate_nodes(members, depth, *_SPLIT_COLUMNS))
        members = _assign_to_child_nodes(members)
        child_flows = skew_join(flows, splits, _NODE_KEY).filter(
            "source[slot] = target[slot]"
        )
        flows = child_flows.withColumn(
            "node_id", F.expr("xxhash64(node_id, source[slot])")
        ).select(*flows.columns)
    upper_nodes = reduce(DataFrame.unionByName, levels)
    return upper_nodes.unionByName(
        _aggregate_nodes(members, options.max_depth), allowMissingColumns=True
    )


def _build_root_members(skus: DataFrame) -> DataFrame:
    """Assign SKUs to root nodes, with one cleaned value for each of their category's attribute ``names``."""

    def get_attribute_value(name: Column) -> Column:
        return F.coalesce(
            clean_attribute_value(F.try_element_at("attributes", name)), F.lit(MISSING)
        )

    skus = materialize(skus, "described")
    return skew_join(
        skus,
        materialize(get_attribute_names_from_map(skus), "names"),
        [CATEGORY],
        "left",
    ).select(
        CATEGORY,
        SKU,
        "sale_amount",
        "names",
        F.transform("names", get_attribute_value).alias("labels"),
        F.xxhash64(CATEGORY).alias("node_id"),
        *map(
            F.expr,
            [
                "bigint(null) AS parent_id",
                "string(null) AS attr_name",
                "string(null) AS attr_value",
            ],
        ),
    )


def _build_root_flows(switching_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Build the flows between distinct SKUs. Attribute values are hashed to keep this large table compact."""
    label_hashes = members.select(
        SKU, F.transform("labels", lambda label: F.xxhash64(label))
    )
    flows = skew_join(
        switching_pairs.filter("from_item_id <> item_id"),
        label_hashes.toDF("from_item_id", "source"),
        ["from_item_id"],
    )
    return skew_join(flows, label_hashes.toDF("item_id", "target"), ["item_id"]).select(
        CATEGORY,
        F.xxhash64(CATEGORY).alias("node_id"),
        "source",
        "target",
        "transitions",
        "spendswitch_ad",
    )


def _assign_to_child_nodes(members: DataFrame) -> DataFrame:
    child_columns = {
        "node_id": F.expr("xxhash64(node_id, xxhash64(labels[slot]))"),
        "parent_id": F.col("node_id"),
        "attr_name": F.col("split_attr"),
        "attr_value": F.expr("labels[slot]"),
    }
    return (
        members.filter("slot IS NOT NULL")
        .withColumns(child_columns)
        .drop("slot", *_SPLIT_COLUMNS)
    )


def _aggregate_nodes(members: DataFrame, depth: int, *node_columns: str) -> DataFrame:
    by_node = members.groupBy(
        *_NODE_KEY, "parent_id", F.lit(depth).alias("depth"), "attr_name", "attr_value"
    )
    return by_node.agg(
        F.count("*").alias("sku_count"),
        (sum_cents("sale_amount") / 100).alias("sale_amount"),
        *(F.max(name).alias(name) for name in node_columns),
    )


def _find_best_splits(flows: DataFrame, options: TreeOptions) -> DataFrame:
    """Return the index (``slot``) of the best category attribute for each node that meets the split thresholds."""
    endpoints = flows.selectExpr(
        "*", "posexplode(source) AS (slot, origin)"
    ).selectExpr(
        *_NODE_KEY,
        "slot",
        "transitions",
        "spendswitch_ad AS spend",
        "origin = target[slot] AS stays",
        "stack(2, origin, true, target[slot], false) AS (value, is_source)",
    )
    value_totals = endpoints.groupBy(*_NODE_KEY, "slot", "value").agg(
        F.expr("sum(if(is_source, transitions, 0)) AS transitions"),
        F.expr("sum(if(is_source, spend, 0)) AS outflow"),
        F.expr("sum(if(is_source, 0, spend)) AS inflow"),
        F.expr("sum(if(is_source AND stays, spend, 0)) AS stayed"),
    )
    scores = value_totals.groupBy(*_NODE_KEY, "slot").agg(
        F.sum("transitions").alias("transitions"),
        F.expr("try_divide(sum(stayed), sum(outflow)) AS stay_share"),
        F.expr(
            "try_divide(sum(outflow * inflow), pow(sum(outflow), 2)) AS chance_share"
        ),
    )
    # Round so that attributes with equivalent splits tie. The first attribute name breaks the tie.
    scores = scores.withColumn("loss", F.expr("round(chance_share - stay_share, 9)"))
    standard_error = F.expr(
        "sqrt(greatest(chance_share * (1 - chance_share), 0) / transitions)"
    )
    required_gain = F.greatest(
        F.lit(options.min_gain), options.min_significance * standard_error
    )
    candidates = scores.filter(
        (F.col("transitions") >= options.min_transitions)
        & (-F.col("loss") >= required_gain)
    )
    return keep_first(candidates, _NODE_KEY, ["loss", "slot"]).drop(
        "transitions", "loss"
    )
