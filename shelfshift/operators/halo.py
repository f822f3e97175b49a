"""Loyal-customer halo effect: the sales lost beyond a SKU's own when it is delisted.

A focus customer who cannot find a SKU may take their entire spend elsewhere. ``alpha`` is the ratio of that
expected loss to the SKU's direct loss, and the halo factor spreads it over the SKU's total sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, CATEGORY_LEVELS, SKU
from shelfshift.functions.numbers import safe_divide, from_cents
from shelfshift.operators.customers import CUSTOMER_KEY, category_share
from shelfshift.operators.joins import skew_join, with_group_totals
from shelfshift.scratch import materialize

CUSTOMER_CLASSES = ("focus", "primary", "other")

CLASS_COLUMNS = tuple(
    column
    for name in CUSTOMER_CLASSES
    for column in (
        f"{name}_user_num",
        f"{name}_user_total_sales",
        f"avg_{name}_user_sales",
    )
)

# Halo factors supplied by an external model.
EXTERNAL_FACTORS = (
    "old_user_halo_outside",
    "old_user_new_halo_within",
    "new_user_halo_outside",
    "new_user_halo_within",
)


def classed_spend(spend: DataFrame, primary_classes: DataFrame) -> DataFrame:
    """Label each customer's per-SKU spend with their class in the SKU's category.

    ``spend`` includes the customer's totals and ``is_primary``. Equal shares have the same class, so each row
    can be classified locally, using the category's minimum focus share as a threshold.
    """
    focus_by_category = primary_classes.filter("user_class = 'focus'").groupBy(
        "cover", CATEGORY
    )
    thresholds = materialize(
        focus_by_category.agg(F.min(category_share()).alias("_bar")),
        "focus-bars",
        compact=True,
    )
    with_thresholds = skew_join(
        spend.filter(F.col(CATEGORY).isNotNull()),
        thresholds,
        ["cover", CATEGORY],
        "left",
    )
    primary_class = F.when(category_share() >= F.col("_bar"), "focus").otherwise(
        "primary"
    )
    user_class = F.when(F.col("is_primary"), primary_class).otherwise("other")
    return with_thresholds.withColumn("user_class", user_class).drop(
        "is_primary", "_bar"
    )


def class_sales(
    classified_spend: DataFrame, missing_class_as_zero: bool = False
) -> DataFrame:
    """Aggregate each SKU's buyer count and sales by customer class, plus ``sku_cents`` across all classes.

    ``sku_total_sales`` is null if any class never bought the SKU, unless ``missing_class_as_zero`` is set.
    """
    measures = []
    for name in CUSTOMER_CLASSES:
        buyers_sql = f"nullif(count_if(user_class = '{name}'), 0)"
        sales_sql = f"sum(sku_cents) FILTER (WHERE user_class = '{name}') / 100"
        measures += [buyers_sql, sales_sql, f"{sales_sql} / {buyers_sql}"]
    by_class = classified_spend.groupBy(SKU, "cover", *CATEGORY_LEVELS).agg(
        *(
            F.expr(measure).alias(column)
            for measure, column in zip(measures, CLASS_COLUMNS)
        ),
        F.sum("sku_cents").alias("sku_cents"),
    )
    has_all_classes = F.expr(
        " AND ".join(f"{name}_user_num IS NOT NULL" for name in CUSTOMER_CLASSES)
    )
    total_sales = (
        from_cents("sku_cents")
        if missing_class_as_zero
        else F.when(has_all_classes, from_cents("sku_cents"))
    )
    return by_class.withColumn("sku_total_sales", total_sales)


def compute_loss_weights(sales: DataFrame, self_switching: DataFrame) -> DataFrame:
    """Compute the probability that a SKU's sales are lost without substitution: its self-switching rate squared.

    SKUs without a rate fall back to their category's sales-weighted average.
    """
    weighted = sales.join(self_switching, [SKU, CATEGORY], "left").selectExpr(
        SKU, CATEGORY, "sku_cents", "selfswitching * selfswitching AS own_weight"
    )
    averages = (
        weighted.filter("own_weight IS NOT NULL")
        .groupBy(CATEGORY)
        .agg(
            F.expr(
                "try_divide(sum(own_weight * sku_cents), sum(sku_cents)) AS avg_self_switch"
            )
        )
    )
    weight = F.coalesce("own_weight", "avg_self_switch").alias("self_switch_prob")
    with_average = skew_join(weighted, averages, [CATEGORY], "left")
    return with_average.select(SKU, CATEGORY, "own_weight", "avg_self_switch", weight)


def expected_loss(classified_spend: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the expected spend lost from each focus customer if a SKU is delisted.

    ``denominator`` is the direct loss and ``p`` is the churn probability. ``f`` is the probability-weighted
    loss over both outcomes, used to allocate the customer's maximum possible loss across their SKUs.
    """
    focus_spend = classified_spend.filter("user_class = 'focus'")
    direct_loss = F.col("denominator")
    churn_prob = F.col("p")
    blended_loss = F.col("f")
    category_spend = from_cents("category_cents")
    total_spend = from_cents("total_cents")
    losses = (
        skew_join(focus_spend, weights.select(SKU, "self_switch_prob"), [SKU], "left")
        .withColumn("denominator", F.col("self_switch_prob") * from_cents("sku_cents"))
        .withColumn("p", safe_divide(direct_loss, category_spend))
        .withColumn("f", churn_prob * total_spend + (1 - churn_prob) * direct_loss)
    )
    aggregates = F.sum(direct_loss).alias("all_direct"), F.sum(blended_loss).alias(
        "all_f"
    )
    loss_prob = safe_divide(F.col("all_direct"), category_spend) * safe_divide(
        blended_loss, F.col("all_f")
    )
    return with_group_totals(losses, [*CUSTOMER_KEY, CATEGORY], *aggregates).select(
        CATEGORY,
        "user_id",
        SKU,
        direct_loss,
        churn_prob,
        blended_loss,
        (loss_prob * total_spend).alias("expected_loss"),
    )


def compute_halo_factors(sales: DataFrame, losses: DataFrame) -> DataFrame:
    """Add ``alpha`` and ``halo_factor`` to the output of ``class_sales``. Both default to 1 (no halo effect)."""
    alpha = safe_divide(F.sum("expected_loss"), F.sum("denominator")).alias("alpha")
    factor_sql = """
        if(alpha > 1 AND focus_user_total_sales > 0 AND sku_total_sales > 0,
           1 + (alpha - 1) * focus_user_total_sales / sku_total_sales, 1D)"""
    with_alpha = sales.join(losses.groupBy(SKU).agg(alpha), SKU, "left").fillna(
        {"alpha": 1.0}
    )
    return with_alpha.withColumn("halo_factor", F.expr(factor_sql))


def combine_halo_factors(halo: DataFrame, external_factors: DataFrame) -> DataFrame:
    """Join the loyal-customer halo with the external factors, filling missing external factors with 0."""
    loyal_halo = halo.select(
        SKU, F.col("halo_factor").alias("loyal_halo"), *CATEGORY_LEVELS
    )
    joined = loyal_halo.join(external_factors, SKU, "left").fillna(
        0.0, list(EXTERNAL_FACTORS)
    )
    return joined.select(SKU, "loyal_halo", *EXTERNAL_FACTORS, *CATEGORY_LEVELS)
