"""Assortment optimisation: selecting the SKUs to carry in each category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, RIVAL_SITE, SKU
from shelfshift.config import AssortmentOptions
from shelfshift.functions.numbers import cents, excess_over_share
from shelfshift.functions.text import clean_attribute_value
from shelfshift.operators.candidates import CANDIDATE_KEY, with_delisting_loss
from shelfshift.operators.joins import skew_join, with_group_totals
from shelfshift.operators.ranking import running_sum_within
from shelfshift.scratch import materialize


def impute_missing_metrics(candidates: DataFrame) -> DataFrame:
    """Impute sales and loyalty so that missing metrics do not make dropping a SKU appear cost-free.

    ``candidates`` must include known sales. Positive order sales replace a non-positive estimate. A SKU with
    no measured or predicted loyalty gets its category's mean, falling back to 1 (all sales at risk).
    """
    is_known = "coalesce(selfswitching, predicted_selfswitching) IS NOT NULL"
    mean_switching = F.expr(
        f"coalesce(avg(final_switching) FILTER (WHERE {is_known}), 1) AS usual_switching"
    )
    imputed_columns = {
        "total_net_sales": F.expr(
            "if(total_net_sales <= 0 AND order_net_sales > 0, order_net_sales, total_net_sales)"
        ),
        "final_switching": F.expr(f"if({is_known}, final_switching, usual_switching)"),
    }
    with_category_mean = with_group_totals(
        candidates, [CATEGORY], mean_switching, few_groups=True
    )
    return with_category_mean.withColumns(imputed_columns).drop("usual_switching")


def with_utility(candidates: DataFrame, sales_weight: float) -> DataFrame:
    """Add each SKU's incremental sales and margin over its substitutes, and the resulting ``utility``.

    Non-transferable sales contribute their full margin. Sales that would transfer to substitutes contribute
    only the difference between the SKU's profit rate and the category's sales-weighted average.
    """
    weight = "nvl2(profit_rate, greatest(total_net_sales, 0), 0)"
    mean_rate = F.expr(
        f"coalesce(try_divide(sum(profit_rate * {weight}), sum({weight})), 0) AS usual_rate"
    )
    margin = "(total_loss * rate + (total_net_sales - direct_loss) * (rate - usual_rate)) / 100"
    return (
        with_group_totals(
            with_delisting_loss(candidates), [CATEGORY], mean_rate, few_groups=True
        )
        .withColumn("rate", F.coalesce("profit_rate", "usual_rate"))
        .selectExpr(
            "*", "total_loss AS incremental_sales", f"{margin} AS incremental_margin"
        )
        .withColumn(
            "utility",
            F.col("incremental_margin") + sales_weight * F.col("incremental_sales"),
        )
    )


def choose_assortment(
    candidates: DataFrame,
    switching: DataFrame,
    options: AssortmentOptions = AssortmentOptions(),
) -> DataFrame:
    """Label each retailer SKU as 'keep' or 'drop', and each rival SKU as 'add' or 'skip'.

    The lowest-utility SKUs are dropped up to the sales budget and replaced with the rival's highest-utility
    SKUs. Impacts account for all drops jointly: demand that would transfer to another dropped SKU,
    according to the ``switching`` probabilities, is also lost. SKUs with unknown (null) sales are neither
    dropped nor added.
    """
    scored = with_utility(candidates, options.sales_weight).withColumns(
        {
            "utility_cents": cents("utility"),
            "sales_cents": F.greatest(cents("total_net_sales"), F.lit(0)),
            "is_rival": F.col("web_id").eqNullSafe(RIVAL_SITE),
        }
    )
    scored = materialize(scored, "valued", compact=True)
    eligible = scored.filter("total_net_sales IS NOT NULL")
    dropped = materialize(
        _select_drops(eligible.filter("NOT is_rival"), options.max_dropped_sales),
        "dropped",
    )
    added = _select_additions(eligible.filter("is_rival"), dropped, options.refill)
    changes = _compute_dropped_substitute_shares(dropped, switching).withColumn(
        "decision", F.lit("drop")
    )
    changes = changes.unionByName(
        added.withColumn("decision", F.lit("add")), allowMissingColumns=True
    )

    lost_transfer_sales = "(total_net_sales - direct_loss) * stranded_share"
    return scored.join(changes, CANDIDATE_KEY, "left").selectExpr(
        *CANDIDATE_KEY,
        "web_id",
        "subclass",
        "total_net_sales",
        "utility",
        "coalesce(decision, if(is_rival, 'skip', 'keep')) AS decision",
        f"""CASE decision WHEN 'add' THEN incremental_sales
                          WHEN 'drop' THEN -incremental_sales - {lost_transfer_sales}
                          ELSE 0 END AS sales_impact""",
        f"""CASE decision WHEN 'add' THEN incremental_margin
                          WHEN 'drop' THEN -incremental_margin - {lost_transfer_sales} * usual_rate / 100
                          ELSE 0 END AS margin_impact""",
    )


def _select_drops(own_skus: DataFrame, budget: float) -> DataFrame:
    """Select the lowest-utility SKUs within the budget, protecting each subclass's highest-utility SKU with sales."""
    own_skus = own_skus.withColumn("need", clean_attribute_value(F.col("subclass")))
    is_anchor_eligible = "sales_cents > 0 AND need IS NOT NULL"
    anchor_sku = F.expr(
        f"max_by({SKU}, (utility_cents, {SKU})) FILTER (WHERE {is_anchor_eligible}) AS anchor"
    )
    with_anchor = with_group_totals(own_skus, [CATEGORY, "need"], anchor_sku)
    category_sales = own_skus.groupBy(CATEGORY).agg(
        F.sum("sales_cents").alias("current_cents")
    )

    def is_within_budget(sales_col: str) -> Column:
        return excess_over_share(F.col(sales_col), F.col("current_cents"), budget) <= 0

    eligible = skew_join(with_anchor, category_sales, [CATEGORY]).filter(
        is_within_budget("sales_cents") & ~F.equal_null(SKU, "anchor")
    )
    eligible = eligible.selectExpr(
        *CANDIDATE_KEY,
        "utility_cents",
        "-utility_cents AS saving",
        "sales_cents",
        "current_cents",
    )
    return running_sum_within(
        eligible, [CATEGORY], "saving", [SKU], "sales_cents"
    ).filter(is_within_budget("running_sum"))


def _select_additions(
    rival_skus: DataFrame, dropped: DataFrame, refill_ratio: float
) -> DataFrame:
    """Select the top rival SKUs for the freed slots.

    An added SKU's utility must be positive and exceed that of every dropped SKU in its category.
    """
    limits = dropped.groupBy(CATEGORY).agg(
        (F.count("*") * refill_ratio).alias("places"),
        F.expr("greatest(max(utility_cents), 0) AS bar"),
    )
    ranked = running_sum_within(
        rival_skus.select(*CANDIDATE_KEY, "utility_cents"),
        [CATEGORY],
        "utility_cents",
        [SKU],
    )
    return (
        skew_join(ranked, limits, [CATEGORY])
        .filter("place <= places AND utility_cents > bar")
        .select(*CANDIDATE_KEY)
    )


def _compute_dropped_substitute_shares(
    dropped: DataFrame, switching: DataFrame
) -> DataFrame:
    """Compute the share of each dropped SKU's switching customers whose substitute is also dropped.

    Where no switching was measured, demand is assumed to transfer in proportion to sales within the category.
    """
    dropped_targets = dropped.selectExpr(
        CATEGORY, f"{SKU} AS dst_item_id", "true AS is_gone"
    )
    substitutions = skew_join(
        switching.filter("src_item_id <> dst_item_id"),
        dropped_targets,
        [CATEGORY, "dst_item_id"],
        "left",
    )
    measured_shares = substitutions.groupBy(
        CATEGORY, F.col("src_item_id").alias(SKU)
    ).agg(
        F.expr(
            "try_divide(sum(if(is_gone, switching_prob, 0)), sum(switching_prob)) AS measured"
        )
    )
    sales_share = F.expr("try_divide(sum(sales_cents), max(current_cents)) AS by_sales")
    shares = with_group_totals(dropped, [CATEGORY], sales_share).join(
        measured_shares, CANDIDATE_KEY, "left"
    )
    return shares.selectExpr(
        *CANDIDATE_KEY, "coalesce(measured, by_sales, 0) AS stranded_share"
    )


def assortment_impact(decisions: DataFrame) -> DataFrame:
    """Aggregate the kept, added and dropped SKU counts and the sales and margin impact per category."""
    return decisions.groupBy(CATEGORY).agg(
        F.expr("count_if(decision = 'keep') AS kept_skus"),
        F.expr("count_if(decision = 'add') AS added_skus"),
        F.expr("count_if(decision = 'drop') AS dropped_skus"),
        F.expr(
            "sum(if(decision IN ('keep', 'drop'), total_net_sales, 0)) AS current_sales"
        ),
        F.sum("sales_impact").alias("sales_impact"),
        F.sum("margin_impact").alias("margin_impact"),
    )
