"""Compute one comparable price per product across the three sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, RIVAL_SITE, SKU
from shelfshift.functions.numbers import cents
from shelfshift.operators.attributes import PRODUCT_KEY
from shelfshift.operators.joins import ROWS_PER_GROUP, skew_join, split_by_group_size

# Deduplication key for a product's order lines.
_SALE_KEY_COLUMNS = ("sale_ord_id", "sale_qtty", "before_prefr_amount")
# Also part of the key. These only distinguish versions of an order line, so they are reduced to a 64-bit hash.
_SALE_DETAIL_COLUMNS = (
    "parent_sale_ord_id",
    "user_id",
    "sale_ord_tm",
    "after_prefr_amount",
)


def compute_selling_prices(orders: DataFrame, min_lines: int = 3) -> DataFrame:
    """Compute the undiscounted unit price, truncated to an integer, of products with at least ``min_lines`` lines.

    Duplicate lines count towards ``min_lines`` but not the price; lines without a timestamp count only towards
    the price. Non-skewed products are shuffled once, while skewed products are spread over many tasks.
    """
    details = F.xxhash64(
        *(part for name in _SALE_DETAIL_COLUMNS for part in (F.isnull(name), name))
    ).alias("details")
    has_timestamp = F.isnotnull("sale_ord_tm").alias("is_timed")
    lines = orders.withColumnRenamed(SKU, "sku_id").select(
        details, *_SALE_KEY_COLUMNS, *PRODUCT_KEY, has_timestamp
    )
    non_skewed, skewed = split_by_group_size(lines, PRODUCT_KEY, ROWS_PER_GROUP)
    totals = _aggregate_sales(non_skewed.repartition(*PRODUCT_KEY))
    if skewed is not None:
        totals = totals.unionByName(_aggregate_sales(skewed))
    valid_totals = totals.filter(F.col("lines") >= min_lines).filter(
        "units <> 0 AND cents IS NOT NULL"
    )
    return valid_totals.selectExpr(
        *PRODUCT_KEY, "cents div (100 * units) AS selling_price"
    )


def _aggregate_sales(lines: DataFrame) -> DataFrame:
    sales = lines.groupBy("details", *_SALE_KEY_COLUMNS, *PRODUCT_KEY).agg(
        F.count_if("is_timed").alias("timed_copies")
    )
    return sales.groupBy(*PRODUCT_KEY).agg(
        F.sum("timed_copies").alias("lines"),
        F.sum(cents("before_prefr_amount")).alias("cents"),
        F.expr("sum(bigint(sale_qtty)) AS units"),
    )


def get_competitor_prices(candidates: DataFrame) -> DataFrame:
    """Return the latest listed price of each competitor product, truncated to an integer."""
    listings = candidates.filter(
        (F.col("web_id") == RIVAL_SITE) & F.col("rival_price").isNotNull()
    )
    return listings.groupBy(*PRODUCT_KEY).agg(
        F.max_by("rival_price", "row_seq").cast("long").alias("rival_price")
    )


def compute_mean_prices(orders: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each product's selling price, falling back to the competitor's price."""
    prices = compute_selling_prices(orders).join(
        get_competitor_prices(candidates), list(PRODUCT_KEY), "full"
    )
    return prices.selectExpr(
        *PRODUCT_KEY,
        "coalesce(selling_price, rival_price) AS mean_price",
        "if(selling_price IS NULL, 'rival', 'orders') AS price_source",
    )


def compute_price_z_scores(rows: DataFrame) -> DataFrame:
    """Compute each product's price z-score (``price_z``) within its category; null if all prices are equal."""
    products = rows.select(*PRODUCT_KEY, "web_id", "mean_price").distinct()
    category_stats = products.groupBy(CATEGORY).agg(
        F.avg("mean_price").alias("mean"),
        F.expr(
            "if(min(mean_price) < max(mean_price), stddev_samp(mean_price), null) AS deviation"
        ),
    )
    with_stats = skew_join(products, category_stats, [CATEGORY])
    return with_stats.selectExpr(
        *PRODUCT_KEY, "web_id", "(mean_price - mean) / deviation AS price_z"
    )
