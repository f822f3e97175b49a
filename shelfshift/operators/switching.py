"""Order-based switching: spend that moves between items in consecutive baskets.

Items bought consecutively may be complements rather than substitutes, so switched spend gets two
adjustments: one for how widely buyers spread their spend (``cr``), and one for how much more often
the two items share a basket than expected by chance (``ci``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SKU
from shelfshift.operators.joins import skew_join, with_group_totals
from shelfshift.operators.pairing import (
    MEMBERS_COLUMN,
    build_offset_pairs,
    explode_members,
)
from shelfshift.scratch import materialize

PAIR_KEYS = ("from_item_id", "item_id")

# Values of ``gap``, the basket offset from a pair's first item to its second.
SAME_BASKET, NEXT_BASKET = 0, 1

_SWITCHING_AGGREGATES = (
    "count_if(gap = 1) AS transitions",
    "sum(a_amount) FILTER (WHERE gap = 1) AS from_amount",
    "sum(b_amount) FILTER (WHERE gap = 1) AS amount",
    "sum(worth) FILTER (WHERE gap = 1) AS spendswitch",
)
_SHARED_BASKET_AGGREGATES = (
    "count_if(gap = 0) AS pair_baskets",
    """coalesce(sum(a_comp_index * worth) FILTER (WHERE gap = 0)
                / sum(a_amount + b_amount) FILTER (WHERE gap = 0), 0) AS cr""",
)


def build_basket_pairs(
    baskets: DataFrame, scope: Sequence[str], gaps: Sequence[int]
) -> DataFrame:
    """Pair each item with the other items in its basket or all items in the next basket, according to ``gaps``.

    ``worth`` allocates the two baskets' combined spend in proportion to each item's share of its basket.
    """
    pairs = build_offset_pairs(baskets, ["user_id", *scope], "seq", gaps)
    renamed = pairs.withColumnsRenamed(
        {"a_item_id": "from_item_id", "b_item_id": "item_id"}
    )
    pair_spend = "(a_amount / a_basket_amount) * (b_amount / b_basket_amount) * (a_basket_amount + b_basket_amount)"
    return renamed.filter("gap > 0 OR from_item_id <> item_id").withColumn(
        "worth", F.expr(pair_spend)
    )


def _aggregate_by_pair(
    baskets: DataFrame, scope: Sequence[str], gaps: Sequence[int], *aggregates: str
) -> DataFrame:
    return (
        build_basket_pairs(baskets, scope, gaps)
        .groupBy(*scope, *PAIR_KEYS)
        .agg(*map(F.expr, aggregates))
    )


def compute_switched_spend(baskets: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute basket-to-basket ``transitions`` and switched spend (``spendswitch``) per ordered item pair."""
    return _aggregate_by_pair(baskets, scope, [NEXT_BASKET], *_SWITCHING_AGGREGATES)


def compute_shared_baskets(baskets: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute the shared basket count and complement rate ``cr`` per ordered pair of distinct items.

    ``cr`` weights the pair's allocated spend in those baskets by the buyer's ``comp_index``, a column of ``baskets``.
    """
    return _aggregate_by_pair(baskets, scope, [SAME_BASKET], *_SHARED_BASKET_AGGREGATES)


def compute_customer_concentration(
    baskets: DataFrame, items: DataFrame, scope: Sequence[str], *columns: str
) -> DataFrame:
    """Compute each customer's normalised Theil index over the scope's ``items``.

    ``baskets`` must contain only those items. ``comp_index`` ranges from 1 (spend spread evenly over all items)
    to -1 (a single item). Both indices are null in a single-item scope. Any given ``columns`` are collected
    from each customer's rows into ``MEMBERS_COLUMN``.
    """
    item_aggs = (
        [F.collect_list(F.struct(*columns)).alias(MEMBERS_COLUMN)] if columns else []
    )
    customer_aggs = (
        [F.flatten(F.collect_list(MEMBERS_COLUMN)).alias(MEMBERS_COLUMN)]
        if columns
        else []
    )
    spend = baskets.groupBy(*scope, "user_id", "item_id").agg(
        F.sum("amount").alias("x"), *item_aggs
    )
    # With shares w = x / X, the entropy -sum(w ln w) equals ln X - sum(x ln x) / X, avoiding a second pass for X.
    customers = spend.groupBy(*scope, "user_id").agg(
        F.count("*").alias("items_bought"),
        F.expr("if(count(*) = 1, 0D, ln(sum(x)) - sum(x * ln(x)) / sum(x)) AS entropy"),
        *customer_aggs,
    )
    scope_sizes = materialize(
        items.groupBy(*scope).agg(F.count("*").alias("scope_items")), "scope-sizes"
    )
    return (
        skew_join(customers, scope_sizes, scope)
        .withColumn(
            "t",
            F.expr(
                "if(scope_items > 1, greatest(1 - entropy / ln(scope_items), 0D), null)"
            ),
        )
        .selectExpr(
            *scope,
            "user_id",
            "items_bought",
            "scope_items",
            "t AS theil",
            "(1 - 2 * t) / (2 * t * t - 2 * t + 1) AS comp_index",
            *([MEMBERS_COLUMN] if columns else []),
        )
    )


def with_concentration(
    baskets: DataFrame, items: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Add the buyer's ``comp_index`` to each basket row, nesting rows by customer as in ``collect_members``."""
    customers = compute_customer_concentration(
        baskets, items, scope, *baskets.drop("user_id", *scope).columns
    )
    members = F.transform(
        MEMBERS_COLUMN, lambda row: row.withField("comp_index", F.col("comp_index"))
    )
    return customers.select("user_id", *scope, members.alias(MEMBERS_COLUMN))


def with_lift(
    pairs: DataFrame, baskets: DataFrame, order_counts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Add ``lift`` and ``ci`` to ``compute_shared_baskets`` output; ``ci`` falls from 0 to -1 as lift rises above 1."""
    counts = (
        explode_members(baskets)
        .groupBy(*scope, "item_id")
        .agg(F.count("*").alias("item_baskets"))
    )
    counts = materialize(skew_join(counts, order_counts, scope), "basket-counts")
    from_counts = counts.selectExpr(
        *scope, "item_id AS from_item_id", "item_baskets AS from_baskets"
    )
    with_counts = skew_join(pairs, counts, [*scope, "item_id"])
    return (
        skew_join(with_counts, from_counts, [*scope, "from_item_id"])
        .withColumn(
            "lift",
            F.expr(
                "1D * pair_baskets * order_count / (1D * from_baskets * item_baskets)"
            ),
        )
        .withColumn(
            "ci", F.expr("if(lift > 1, (1 - lift * lift) / (1 + lift * lift), 0D)")
        )
    )


def compute_adjusted_spend(
    baskets: DataFrame, order_counts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Compute switched spend with the ``cr`` and ``ci`` adjustments applied, in a single pass over the pairs."""
    pairs = _aggregate_by_pair(
        baskets,
        scope,
        [SAME_BASKET, NEXT_BASKET],
        *_SWITCHING_AGGREGATES,
        *_SHARED_BASKET_AGGREGATES,
    )
    # Filter nulls up front: the joins would add these filters to only one branch, preventing shuffle reuse.
    pairs = pairs.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in (*scope, *PAIR_KEYS))
    ).filter("transitions > 0")
    # Most pairs never share a basket, so they can skip the lift lookup.
    with_ci = with_lift(
        pairs.filter("pair_baskets > 0"), baskets, order_counts, scope
    ).select(*pairs.columns, "ci")
    return (
        with_ci.unionByName(
            pairs.filter("pair_baskets = 0").withColumn("ci", F.lit(0.0))
        )
        .withColumn("spendswitch_ca", F.expr("spendswitch * (1 + cr)"))
        .withColumn("spendswitch_ad", F.expr("spendswitch_ca * (1 + ci)"))
        .drop("pair_baskets")
    )


def compute_switching_probabilities(
    adjusted_spend: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Compute each pair's share of its source item's total adjusted spend."""
    total = F.sum("spendswitch_ad").alias("source_total")
    return with_group_totals(
        adjusted_spend, [*scope, "from_item_id"], total
    ).selectExpr(
        *scope,
        "from_item_id AS src_item_id",
        "item_id AS dst_item_id",
        "try_divide(spendswitch_ad, source_total) AS switching_prob",
    )


def compute_self_switching_probabilities(
    adjusted_spend: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Compute each source item's probability of switching to itself (``selfswitching``); null if it never does."""
    share = "try_divide(sum(spendswitch_ad) FILTER (WHERE from_item_id = item_id), sum(spendswitch_ad))"
    return (
        adjusted_spend.groupBy(*scope, "from_item_id")
        .agg(F.expr(share))
        .toDF(*scope, "item_id", "selfswitching")
    )


def self_switching(probabilities: DataFrame) -> DataFrame:
    """Return the repurchase probability (``selfswitching``) per category and SKU, where positive."""
    self_pairs = probabilities.filter(
        "src_item_id = dst_item_id AND switching_prob > 0"
    )
    return self_pairs.selectExpr(
        CATEGORY, f"src_item_id AS {SKU}", "switching_prob AS selfswitching"
    )
