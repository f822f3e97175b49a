"""Segment customers by spend to identify the store's loyal customers.

A customer's spend is aggregated per *cover*: a level-1 category, or all fast-moving consumer goods
combined. *Primary* customers are a cover's top spenders. A category's *focus* customers are the
primary customers with the highest share of their spend in it. All remaining customers are *other*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfshift.codes import (
    CATEGORY,
    CATEGORY_LEVELS,
    FIRST_CATEGORY,
    FMCG_CATEGORIES,
    MERGED_CATEGORY,
    SECOND_CATEGORY,
    SKU,
)
from shelfshift.config import DateRange
from shelfshift.functions.dates import calendar_day
from shelfshift.functions.numbers import excess_over_share, fraction_sort_key, sum_cents
from shelfshift.functions.text import repair_nul
from shelfshift.operators.dedupe import keep_first
from shelfshift.operators.joins import skew_join, with_group_totals
from shelfshift.operators.ranking import rank_within, running_sum_within
from shelfshift.scratch import materialize

FMCG_COVER = "_".join(FMCG_CATEGORIES)

CUSTOMER_KEY = ("user_id", "cover")

# Deduplication key: rows that match on these columns are versions of the same order line.
ORDER_LINE_KEY = ("user_id", SKU, "sale_ord_id", "parent_sale_ord_id", "sale_day")

_TEXT_FIELDS = ("user_id", *CATEGORY_LEVELS)

# Resolution of the spend histogram: bins are about 1% wide.
_BINS_PER_LOG_UNIT = 100


def cover() -> Column:
    level1_code = F.col(FIRST_CATEGORY)
    return (
        F.when(level1_code.isin(*FMCG_CATEGORIES), FMCG_COVER)
        .otherwise(level1_code)
        .alias("cover")
    )


def cover_name() -> Column:
    return F.when(F.col("cover") == FMCG_COVER, "FMCG").otherwise(
        F.expr("'Level-1 category ' || cover")
    )


def filter_self_operated_sales(order_lines: DataFrame, period: DateRange) -> DataFrame:
    """Keep valid lines sold directly by the retailer within ``period``, pruning earlier ``dt`` partitions."""
    in_period = order_lines.filter(
        (F.col("dt") >= period.start) & period.holds_time("sale_ord_tm")
    )
    return in_period.filter(
        "sale_ord_valid_flag = 1 AND pop_vender_id = '' AND user_id <> ''"
    )


def prepare_self_operated_lines(
    order_lines: DataFrame,
    snapshot: DataFrame,
    period: DateRange,
    *,
    together: bool = False,
) -> DataFrame:
    """Apply ``filter_self_operated_sales`` and join each line to its categories from the snapshot.

    Lines with a tab or line break in a text field cannot be exported and are dropped. ``together`` partitions
    the output by SKU, so ``deduplicate_order_lines`` and ``sum_sku_spend`` need no further shuffle.
    """
    lines = filter_self_operated_sales(order_lines, period).withColumn(
        "sale_day", calendar_day("sale_ord_tm")
    )
    skus = snapshot.filter(F.col(FIRST_CATEGORY).isNotNull()).select(
        SKU, *CATEGORY_LEVELS, cover()
    )
    line_cols = [
        "user_id",
        "parent_sale_ord_id",
        SKU,
        "sale_ord_id",
        "sale_day",
        "sale_qtty",
        "after_prefr_amount",
    ]
    if together:
        joined = (
            lines.select(*line_cols)
            .repartition(SKU)
            .join(skus.repartition(SKU).distinct(), SKU)
        )
    else:
        joined = skew_join(lines.select(*line_cols), skus.distinct(), [SKU])
    return joined.select("cover", *line_cols, *CATEGORY_LEVELS).filter(
        ~F.concat_ws("", *_TEXT_FIELDS).rlike("[\t\r\n]")
    )


def with_repaired_text(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {name: repair_nul(F.col(name)) for name in ("cover", *_TEXT_FIELDS)}
    )


def deduplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate order lines, keeping the version with the smallest quantity, then the smallest amount."""
    return keep_first(lines, ORDER_LINE_KEY, ["sale_qtty", "after_prefr_amount"])


def sum_sku_spend(lines: DataFrame) -> DataFrame:
    """Sum spend per customer and SKU as ``sku_cents``."""
    by_sku = lines.groupBy(*CUSTOMER_KEY, SKU, *CATEGORY_LEVELS)
    return by_sku.agg(sum_cents("after_prefr_amount").alias("sku_cents"))


def with_customer_totals(
    spend: DataFrame, category: Column, *, together: bool = False
) -> DataFrame:
    """Add each customer's ``total_cents`` per cover and ``category_cents`` per category to ``sum_sku_spend`` output.

    Set ``together`` to avoid a shuffle if the input is partitioned by customer. The default handles any group size.
    """
    df = spend.withColumn("_category", category)
    spend_sum = F.sum("sku_cents")
    for name, group_keys in (
        ("category_cents", [*CUSTOMER_KEY, "_category"]),
        ("total_cents", CUSTOMER_KEY),
    ):
        if together:
            df = df.withColumn(name, spend_sum.over(Window.partitionBy(*group_keys)))
        else:
            df = with_group_totals(df, group_keys, spend_sum.alias(name))
    return df.drop("_category")


def compute_sku_order_stats(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute net sales, checkout count and order count per SKU for each of the given customers."""
    customer_lines = skew_join(lines, customers, CUSTOMER_KEY, "left_semi")
    return customer_lines.groupBy("cover", CATEGORY, "user_id", SKU).agg(
        (sum_cents("after_prefr_amount") / 100).alias("sku_net_sales"),
        F.count_distinct("parent_sale_ord_id").alias("sku_basket_num"),
        F.count_distinct("sale_ord_id").alias("sku_order_num"),
    )


def sum_customer_spend(spend: DataFrame) -> DataFrame:
    """Sum spend per customer and cover as ``total_cents``."""
    return spend.groupBy(*CUSTOMER_KEY).agg(F.sum("sku_cents").alias("total_cents"))


def rank_customers_by_spend(totals: DataFrame, primary_share: float) -> DataFrame:
    """Rank each cover's customers by spend and flag those whose cumulative share is within ``primary_share``.

    Shares are relative to the running sum's peak, so customers with negative net spend (from returns)
    do not reduce the denominator.
    """
    running_sum = F.col("running_sum")
    positive_sum = F.col("positive_sum")
    return running_sum_within(
        totals, ["cover"], "total_cents", ["user_id"]
    ).withColumns(
        {
            "cum_share": F.try_divide(running_sum, positive_sum),
            "is_primary": (positive_sum > 0)
            & (excess_over_share(running_sum, positive_sum, primary_share) <= 0),
        }
    )


def with_primary_flag(spend: DataFrame, ranking: DataFrame) -> DataFrame:
    """Add ``is_primary`` from ``ranking`` to rows that already have their customer's ``total_cents``.

    The running sum increases only over positive totals, so primary customers form a contiguous rank range on
    each side of its peak. Comparing rows with the range bounds avoids shuffling them by customer.
    """
    is_positive = (F.col("total_cents") > 0).alias("_is_positive")
    sort_key = F.struct((-F.col("total_cents")).alias("order"), "user_id")
    bound_exprs = F.min(sort_key).alias("_first"), F.max(sort_key).alias("_last")
    bounds = materialize(
        ranking.filter("is_primary").groupBy("cover", is_positive).agg(*bound_exprs),
        "primary-ends",
    )
    is_primary = F.coalesce(
        sort_key.between(F.col("_first"), F.col("_last")), F.lit(False)
    )
    joined = skew_join(
        spend.select("*", is_positive), bounds, ["cover", "_is_positive"], "left"
    )
    return joined.select(*spend.columns, is_primary.alias("is_primary"))


def category_spend(spend: DataFrame, level: str = CATEGORY) -> DataFrame:
    """Aggregate ``with_primary_flag`` output to ``category_cents`` per customer and ``level``, keeping the totals."""
    valid = spend.filter(F.col(level).isNotNull() & F.col(CATEGORY).isNotNull())
    return valid.groupBy(*CUSTOMER_KEY, level, "total_cents", "is_primary").agg(
        F.sum("sku_cents").alias("category_cents")
    )


def category_share() -> Column:
    """Return a sort key for the category's share of a customer's spend."""
    return fraction_sort_key("category_cents", "total_cents")


def classify_primary_customers(
    spend: DataFrame, focus_share: float, level: str = CATEGORY
) -> DataFrame:
    """Filter ``category_spend`` output to primary customers and set ``user_class`` to 'focus' or 'primary'."""
    primary = spend.filter("is_primary").withColumn("share", category_share())
    ranked = rank_within(primary, ["cover", level], "share", ["user_id"])
    is_focus = excess_over_share(F.col("rank"), F.col("group_rows"), focus_share) <= 0
    return ranked.select(
        *spend.columns,
        F.when(is_focus, "focus").otherwise("primary").alias("user_class"),
    )


def classify_all_customers(
    spend: DataFrame, focus_share: float, level: str = CATEGORY
) -> DataFrame:
    """Add ``user_class`` to every row of ``category_spend`` output."""
    non_primary = spend.filter("NOT is_primary").withColumn(
        "user_class", F.lit("other")
    )
    return classify_primary_customers(spend, focus_share, level).unionByName(
        non_primary
    )


def group_sibling_categories(spend: DataFrame) -> DataFrame:
    """Collect the level-3 codes sold per cover and level-2 code as ``members``, concatenated in ``merged_cate_cd``."""
    codes = spend.select("cover", SECOND_CATEGORY, CATEGORY).dropna().distinct()
    groups = codes.groupBy("cover", SECOND_CATEGORY).agg(
        F.sort_array(F.collect_list(CATEGORY)).alias("members")
    )
    return groups.withColumn(MERGED_CATEGORY, F.array_join("members", "-"))


def compute_primary_cutoff(totals: DataFrame, share: float) -> DataFrame:
    """Compute the spend cutoff at which a cover's top customers reach ``share`` of its sales, without a full sort.

    A logarithmic histogram locates the bin containing the cutoff, and only the distinct totals in that
    bin are sorted. Neither the histogram nor that set of totals scales with the number of customers.
    """
    positive_totals = totals.filter("total_cents > 0")
    value_counts = (
        positive_totals.groupBy("cover", "total_cents")
        .agg(F.count("*").alias("users"))
        .selectExpr(
            "*",
            "total_cents * users AS mass",
            f"floor(ln(total_cents) * {_BINS_PER_LOG_UNIT}) AS band",
        )
    )
    value_counts = materialize(value_counts, "spend-values")

    cover_window = Window.partitionBy("cover")
    bins = value_counts.groupBy("cover", "band").agg(
        F.sum("users").alias("users"), F.sum("mass").alias("mass")
    )
    bins = bins.withColumns(
        {
            "user_count": F.sum("users").over(cover_window),
            "sales": F.sum("mass").over(cover_window),
            "reached": F.sum("mass").over(cover_window.orderBy(F.desc("band"))),
        }
    )
    cumulative_sales = F.col("reached")
    total_sales = F.col("sales")
    is_cutoff = (excess_over_share(cumulative_sales, total_sales, share) >= 0) & (
        excess_over_share(cumulative_sales - F.col("mass"), total_sales, share) < 0
    )
    cutoff_bin = bins.filter(is_cutoff).selectExpr(
        "cover", "band", "user_count", "sales", "reached - mass AS above"
    )
    bin_values = value_counts.join(cutoff_bin, ["cover", "band"]).withColumn(
        "reached",
        F.col("above")
        + F.sum("mass").over(cover_window.orderBy(F.desc("total_cents"))),
    )
    return bin_values.filter(is_cutoff).selectExpr(
        "cover", "user_count", "sales / 100 AS net_sales", "total_cents / 100 AS cutoff"
    )
