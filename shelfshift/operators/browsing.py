"""Compute switching from clickstream data, treating items viewed in the same session as substitutes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import SHOPPING_CHANNELS, SKU
from shelfshift.functions.dates import calendar_day
from shelfshift.operators.joins import skew_join, with_group_totals
from shelfshift.operators.pairing import add_reverse_pairs, build_unordered_pairs
from shelfshift.scratch import materialize

# Session IDs are reused across channels and days, so the session key needs all three columns.
SESSION_KEY = ("session_id", "bs", "request_dt")


def filter_shopping_views(page_views: DataFrame) -> DataFrame:
    """Keep views from shopping channels that have a session ID, and add ``request_dt``."""
    valid_views = page_views.filter(
        F.col("session_id").isNotNull() & F.col("bs").isin(*SHOPPING_CHANNELS)
    )
    return valid_views.withColumn(
        "request_dt", calendar_day("request_tm")
    ).withColumnRenamed("sku_id", SKU)


def session_views(page_views: DataFrame) -> DataFrame:
    """Keep shopping views with a non-null timestamp, which is required to assign a session."""
    return filter_shopping_views(page_views.filter("request_tm IS NOT NULL"))


def count_views(views: DataFrame, session_keys: Sequence[str]) -> DataFrame:
    """Count ``views`` per session and ``item_id``."""
    return views.groupBy(*session_keys, "item_id").agg(F.count("*").alias("views"))


def count_view_pairs(
    counts: DataFrame, session_keys: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Count same-session view pairs per scope and unordered item pair.

    Items viewed m and n times contribute m * n pairs, so individual view pairs are never materialized.
    """
    return _sum_by_pair(
        build_unordered_pairs(counts, session_keys, "item_id"),
        scope,
        "a_views * b_views",
    )


def compute_view_pair_deltas(
    old_counts: DataFrame, count_deltas: DataFrame, session_keys: Sequence[str]
) -> DataFrame:
    """Compute the incremental change in ``count_view_pairs`` from adding ``count_deltas`` to ``old_counts``.

    Deltas may be negative. ``old_counts`` only needs to contain the affected sessions.
    """
    counts = (
        old_counts.withColumn("old_views", F.col("views"))
        .unionByName(count_deltas.withColumn("old_views", F.lit(0)))
        .groupBy(*session_keys, "item_id")
        .agg(F.sum("views").alias("views"), F.sum("old_views").alias("old_views"))
        .filter("views > 0 OR old_views > 0")
    )
    pairs = build_unordered_pairs(
        materialize(counts, "changed-sessions"), session_keys, "item_id"
    )
    changed_pairs = pairs.filter("a_views <> a_old_views OR b_views <> b_old_views")
    pair_deltas = _sum_by_pair(
        changed_pairs, (), "a_views * b_views - a_old_views * b_old_views"
    )
    return pair_deltas.filter("page_views_switch <> 0")


def _sum_by_pair(pairs: DataFrame, scope: Sequence[str], weight_sql: str) -> DataFrame:
    weighted = pairs.selectExpr(
        *scope,
        "a_item_id AS src_item_id",
        "b_item_id AS dst_item_id",
        f"{weight_sql} AS n",
    )
    return weighted.groupBy(*scope, "src_item_id", "dst_item_id").agg(
        F.sum("n").alias("page_views_switch")
    )


def compute_view_switching(
    pairs: DataFrame, scope: Sequence[str] = (), exclude_self: bool = False
) -> DataFrame:
    """Expand ``count_view_pairs`` output to both directions and add source totals and switching probabilities.

    With ``exclude_self``, probabilities are conditional on the customer switching to a different item.
    """
    filtered = pairs.filter("src_item_id <> dst_item_id") if exclude_self else pairs
    return _with_probability(
        add_reverse_pairs(filtered, "src_item_id", "dst_item_id"), scope
    )


def _with_probability(directed_pairs: DataFrame, scope: Sequence[str]) -> DataFrame:
    total = F.sum("page_views_switch").alias("source_total")
    with_totals = with_group_totals(directed_pairs, [*scope, "src_item_id"], total)
    return with_totals.withColumn(
        "switching_prob", F.expr("page_views_switch / source_total")
    )


def estimate_view_switching(
    counts: DataFrame,
    session_keys: Sequence[str],
    scope: Sequence[str],
    min_probability: float,
    max_error: float,
) -> DataFrame:
    """Estimate all switching probabilities of at least ``min_probability`` in linear time.

    The probability of switching to an item is a weighted mean of that item's share of the views in
    the source's sessions. Pruning shares below ``max_error`` therefore underestimates it by less than
    ``max_error``, and caps each session at ``1 / max_error`` destinations regardless of its size.
    """
    session_totals = counts.groupBy(*session_keys).agg(
        F.sum("views").alias("session_views")
    )
    long_sessions = materialize(
        session_totals.filter(F.col("session_views") * max_error > 1), "long-sessions"
    )
    is_pruned = F.coalesce(
        F.col("views") < F.col("session_views") * max_error, F.lit(False)
    )
    retained = (
        skew_join(counts, long_sessions, session_keys, "left")
        .filter(~is_pruned)
        .drop("session_views")
    )
    # Collapse each session's pruned items into one destination with a null ID to keep source totals exact.
    pruned = skew_join(counts, long_sessions, session_keys).filter(is_pruned)
    pruned_totals = pruned.groupBy(*session_keys).agg(F.sum("views").alias("views"))
    dst_counts = retained.unionByName(pruned_totals, allowMissingColumns=True)

    def add_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *session_keys, f"item_id AS {prefix}_item_id", f"views AS {prefix}_views"
        )

    pairs = _sum_by_pair(
        skew_join(add_prefix(counts, "a"), add_prefix(dst_counts, "b"), session_keys),
        scope,
        "a_views * b_views",
    )
    estimates = _with_probability(pairs, scope).select(
        *scope, "src_item_id", "dst_item_id", "switching_prob"
    )
    return estimates.filter(
        F.expr("nvl2(dst_item_id, switching_prob, null)") >= min_probability - max_error
    )
