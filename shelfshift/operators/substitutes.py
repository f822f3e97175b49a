"""Reports derived from precomputed switching probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, ON_SALE_STATUS, SKU
from shelfshift.functions.numbers import excess_over_share
from shelfshift.operators.catalog import seller_type
from shelfshift.operators.graph import connected_components, compute_markov_shares
from shelfshift.operators.joins import skew_join, with_group_totals
from shelfshift.scratch import materialize


def find_top_substitutes(
    switching: DataFrame, snapshot: DataFrame, limit: int
) -> DataFrame:
    """For each SKU, return the ``limit`` other on-sale SKUs most often viewed with it."""
    on_sale = (
        snapshot.filter(F.col("sku_status_cd") == ON_SALE_STATUS)
        .select(SKU, seller_type())
        .distinct()
    )
    candidates = switching.filter("src_item_id <> dst_item_id")
    available = skew_join(
        candidates, on_sale.toDF("dst_item_id", "dst_sku_type"), ["dst_item_id"]
    )
    # Spark also applies the row_number limit before the shuffle, so only a few rows of a hot SKU are shuffled.
    rank_window = Window.partitionBy("src_item_id").orderBy(
        F.desc("page_views_switch"), "dst_item_id"
    )
    ranked = available.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= limit
    )
    return ranked.select(
        CATEGORY,
        "src_item_id",
        "place",
        "dst_item_id",
        "dst_sku_type",
        "switching_prob",
    )


def compute_model_agreement(order_model: DataFrame, view_model: DataFrame) -> DataFrame:
    """Compute the overlapping probability mass for each source item present in both models."""
    source_keys = [CATEGORY, "src_item_id"]
    pair_keys = [CATEGORY, "src_item_id", "dst_item_id"]
    combined = order_model.selectExpr(
        *pair_keys, "switching_prob AS by_order"
    ).unionByName(
        view_model.selectExpr(*pair_keys, "switching_prob AS by_log"),
        allowMissingColumns=True,
    )
    # A source has at most one row per model and item, so its pairs are matched and summed in one shuffle.
    pairs = (
        combined.repartition(*source_keys)
        .groupBy(*pair_keys)
        .agg(*(F.max(c).alias(c) for c in ("by_order", "by_log")))
    )
    flagged = pairs.selectExpr(
        "*",
        "by_order IS NOT NULL AND by_log IS NOT NULL AS shared",
        "src_item_id = dst_item_id AS stays",
    )
    metrics = flagged.groupBy(*source_keys).agg(
        F.count("by_order").alias("order_targets"),
        F.count("by_log").alias("log_targets"),
        F.count_if("shared").alias("shared_targets"),
        F.expr("least(sum(if(shared, least(by_order, by_log), 0D)), 1D) AS agreement"),
        F.expr("coalesce(max(by_order) FILTER (WHERE stays), 0D) AS order_self_prob"),
        F.expr("coalesce(max(by_log) FILTER (WHERE stays), 0D) AS log_self_prob"),
    )
    return metrics.filter("order_targets > 0 AND log_targets > 0")


def find_substitution_clusters(
    switching: DataFrame, min_probability: float
) -> DataFrame:
    """Cluster SKUs connected by a switching probability of at least ``min_probability`` in both directions."""
    meets_threshold = (
        excess_over_share(
            F.col("page_views_switch"), F.col("source_total"), min_probability
        )
        >= 0
    )
    is_self_pair = F.expr("src_item_id = dst_item_id")
    edges = switching.filter(meets_threshold | is_self_pair).select(
        CATEGORY, "src_item_id", "dst_item_id"
    )
    edges = materialize(edges, "strong-pairs")
    endpoints = (
        F.least("src_item_id", "dst_item_id"),
        F.greatest("src_item_id", "dst_item_id"),
    )
    mutual_edges = (
        edges.groupBy(*endpoints).count().filter(F.col("count") == 2).drop("count")
    )
    # Every viewed SKU pairs with itself exactly once.
    skus = edges.filter(is_self_pair).select(CATEGORY, F.col("src_item_id").alias(SKU))
    clustered = connected_components(skus, SKU, mutual_edges, "cluster_id")
    with_sizes = with_group_totals(
        clustered, ["cluster_id"], F.count("*").alias("cluster_skus")
    )
    return with_sizes.select(CATEGORY, SKU, "cluster_id", "cluster_skus")


def project_brand_shares(switching: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Project brand shares after each given number of Markov ``steps``, starting from equal shares."""
    transitions = switching.selectExpr(
        CATEGORY,
        "src_item_id AS state",
        "dst_item_id AS next_state",
        "switching_prob AS probability",
    )
    return compute_markov_shares(transitions, [CATEGORY], steps).withColumnRenamed(
        "state", "brand_id"
    )
