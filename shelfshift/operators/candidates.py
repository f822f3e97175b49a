"""Select candidate SKUs for an assortment and enrich them with attributes and metrics.

Each ``with_...`` function adds columns to the candidates without adding or dropping rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import (
    BRAND,
    CATEGORY,
    NET_WEIGHT,
    ON_SALE_STATUS,
    ORIGIN,
    PACKING,
    RIVAL_SITE,
    SITES,
    SKU,
    SUBCLASS,
)
from shelfshift.functions.dates import calendar_day
from shelfshift.functions.numbers import sum_cents
from shelfshift.functions.text import plain_number
from shelfshift.operators.dedupe import keep_last
from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize

CANDIDATE_KEY = [CATEGORY, SKU]

# Text attributes common to all categories, keyed by output column name.
COMMON_ATTRIBUTES = {
    "brand": BRAND,
    "subclass": SUBCLASS,
    "origin": ORIGIN,
    "packing": PACKING,
}

SALES_COLUMNS = (
    "average_net_sales",
    "total_net_sales",
    "first_day_of_sale",
    "predicted_average_net_sales",
)
ATTRIBUTE_COLUMNS = (*COMMON_ATTRIBUTES, "net_weight")
SWITCHING_COLUMNS = ("selfswitching", "predicted_selfswitching", "final_switching")
MARGIN_COLUMNS = ("profit_rate", "average_net_margin", "total_net_margin")


def select_eligible_candidates(
    raw_listings: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return the latest listing per category and SKU, if it is a rival listing or on sale at the retailer."""
    listings = raw_listings.select(
        CATEGORY, F.col("sku_id").alias(SKU), "web_id", "sku_name", "row_seq"
    )
    latest = keep_last(listings, CANDIDATE_KEY, ["row_seq"])
    on_sale = (
        snapshot.filter(F.col("sku_status_cd") == ON_SALE_STATUS)
        .select(*CANDIDATE_KEY)
        .distinct()
    )
    flagged = latest.join(
        on_sale.withColumn("on_sale", F.lit(True)), CANDIDATE_KEY, "left"
    )
    return flagged.filter(F.col("on_sale") | (F.col("web_id") == RIVAL_SITE)).drop(
        "row_seq", "on_sale"
    )


def with_estimates(
    candidates: DataFrame, estimates: DataFrame, start: date
) -> DataFrame:
    """Add ``predicted_selfswitching`` and the ``SALES_COLUMNS``, which default to zero sales since ``start``."""
    renames = {
        "predicted_sales": "predicted_average_net_sales",
        "switchprob_predicted": "predicted_selfswitching",
    }
    metrics = estimates.withColumnsRenamed(renames).select(
        SKU, *SALES_COLUMNS, "predicted_selfswitching"
    )
    joined = candidates.join(metrics, SKU, "left").fillna(0.0, list(SALES_COLUMNS))
    return joined.withColumn(
        "first_day_of_sale", F.coalesce("first_day_of_sale", F.lit(start))
    )


def with_known_sales(
    candidates: DataFrame, estimates: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add order statistics, ``sales_source`` and ``total_net_sales`` (the estimate, else order sales, else null)."""
    order_stats = orders.groupBy(*CANDIDATE_KEY).agg(
        (sum_cents("after_prefr_amount") / 100).alias("order_net_sales"),
        F.min(calendar_day("sale_ord_tm")).alias("first_order_day"),
    )
    estimated_sales = estimates.select(SKU, F.col("total_net_sales").alias("estimate"))
    source_sql = "CASE WHEN estimate IS NOT NULL THEN 'estimate' ELSE nvl2(order_net_sales, 'orders', 'unknown') END"
    return (
        candidates.join(order_stats, CANDIDATE_KEY, "left")
        .join(estimated_sales, SKU, "left")
        .select(
            *candidates.columns,
            "order_net_sales",
            "first_order_day",
            F.coalesce("estimate", "order_net_sales").alias("total_net_sales"),
            F.expr(source_sql).alias("sales_source"),
        )
    )


def get_latest_attributes(attributes: DataFrame) -> DataFrame:
    """Build an ``attributes`` map per category and SKU from each attribute's latest value, even if null."""
    valid_rows = (
        attributes.filter("attr_name IS NOT NULL")
        .withColumnRenamed("sku_id", SKU)
        .repartition(*CANDIDATE_KEY)
    )
    latest = valid_rows.groupBy(SKU, CATEGORY, "attr_name").agg(
        F.expr("max_by(attr_value, row_seq) AS value")
    )
    attribute_map = F.expr(
        "map_from_entries(collect_list((attr_name, value))) AS attributes"
    )
    return latest.groupBy(SKU, CATEGORY).agg(attribute_map)


def with_attributes(candidates: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add the ``attributes`` map and extract the common attributes into the ``ATTRIBUTE_COLUMNS``."""
    columns = {
        name: F.try_element_at("attributes", F.lit(key))
        for name, key in COMMON_ATTRIBUTES.items()
    }
    columns["net_weight"] = plain_number(
        F.try_element_at("attributes", F.lit(NET_WEIGHT))
    )
    return candidates.join(
        get_latest_attributes(attributes), CANDIDATE_KEY, "left"
    ).withColumns(columns)


def with_switching(candidates: DataFrame, self_switching: DataFrame) -> DataFrame:
    """Add the other ``SWITCHING_COLUMNS`` after ``with_estimates``; ``final_switching`` is the unsubstituted share."""
    loyalty = F.coalesce("selfswitching", "predicted_selfswitching", F.lit(0.0))
    return candidates.join(self_switching, CANDIDATE_KEY, "left").withColumn(
        "final_switching", loyalty * loyalty
    )


def compute_site_mean_rates(
    candidates: DataFrame, scope: Sequence[str] = (CATEGORY,)
) -> DataFrame:
    """Compute the count and mean of observed or predicted profit rates per scope and site."""
    known_rates = candidates.filter(
        F.col("web_id").isin(*SITES)
        & F.col("rate_source").isin("observed", "predicted")
    )
    return known_rates.groupBy(*scope, "web_id").agg(
        F.count("*").alias("rated_skus"), F.avg("profit_rate").alias("mean_profit_rate")
    )


def with_rates(
    candidates: DataFrame, rates: DataFrame, scope: Sequence[str] = (CATEGORY,)
) -> DataFrame:
    """Add ``profit_rate`` and ``rate_source`` from ``rates``, falling back to the site mean within the scope."""
    joined = candidates.join(
        rates.select(*CANDIDATE_KEY, "profit_rate", "rate_source"),
        CANDIDATE_KEY,
        "left",
    )
    joined = materialize(joined, "rated")
    site_means = materialize(compute_site_mean_rates(joined, scope), "site-means")
    imputed = skew_join(joined, site_means, [*scope, "web_id"], "left").withColumns(
        {
            "rate_source": F.expr(
                "coalesce(rate_source, nvl2(mean_profit_rate, 'site_mean', 'none'))"
            ),
            "profit_rate": F.coalesce("profit_rate", "mean_profit_rate"),
        }
    )
    return imputed.drop("rated_skus", "mean_profit_rate")


def with_margins(candidates: DataFrame) -> DataFrame:
    """Add the remaining ``MARGIN_COLUMNS`` to candidates that already have profit rates and sales estimates."""
    return candidates.selectExpr(
        "*",
        "profit_rate / 100 * average_net_sales AS average_net_margin",
        "profit_rate / 100 * total_net_sales AS total_net_margin",
    )


def with_halo(candidates: DataFrame, halo: DataFrame) -> DataFrame:
    """Add ``halo_factor``, defaulting to 1 where it is missing."""
    return candidates.join(halo.select(SKU, "halo_factor"), SKU, "left").fillna(
        {"halo_factor": 1.0}
    )


def with_delisting_loss(candidates: DataFrame) -> DataFrame:
    """Add the sales lost by delisting only this SKU, before (``direct_loss``) and after (``total_loss``) halo."""
    with_direct_loss = candidates.withColumn(
        "direct_loss", F.expr("total_net_sales * final_switching")
    )
    return with_direct_loss.withColumn(
        "total_loss", F.expr("direct_loss * halo_factor")
    )
