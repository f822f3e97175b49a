"""Build sequentially numbered baskets for regular customers from order lines.

``scope`` lists the grouping columns that identify an analysis: the category, plus the subclass in
level-4 mode. All scopes are processed in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, GUEST_USER_ID, SKU
from shelfshift.config import DateRange
from shelfshift.functions.dates import calendar_day, week_number
from shelfshift.functions.numbers import (
    cents,
    excess_over_share,
    from_cents,
    sum_cents,
    sum_or_zero,
)
from shelfshift.operators.joins import skew_join
from shelfshift.operators.ranking import running_sum_within

# Columns that identify and sort a customer's baskets, keyed by basket rule.
BASKET_KEYS = {"day": ("sale_day",), "order": ("sale_ord_tm", "parent_sale_ord_id")}


def filter_by_order_date(orders: DataFrame, period: DateRange) -> DataFrame:
    """Keep order lines placed within ``period`` and add the order date as ``sale_day``."""
    return orders.filter(period.holds_time("sale_ord_tm")).withColumn(
        "sale_day", calendar_day("sale_ord_tm")
    )


def join_lines_to_skus(
    lines: DataFrame, skus: DataFrame, *, spread: bool = True
) -> DataFrame:
    """Inner join order lines to ``skus`` on category and SKU, dropping lines with a mismatched category.

    ``spread`` enables skew handling. Disable it when no SKU is a hot key, to avoid shuffling an extra key hash.
    """
    return (
        skew_join(lines, skus, [CATEGORY, SKU])
        if spread
        else lines.join(skus, [CATEGORY, SKU])
    )


def sum_sku_quantities(lines: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Sum whole units as ``sale_qtty`` and count rows as ``lines``, per scope and SKU."""
    units = sum_or_zero(F.col("sale_qtty").cast("long"))
    return lines.groupBy(*scope, SKU).agg(
        units.alias("sale_qtty"), F.count("*").alias("lines")
    )


def head_skus(lines: DataFrame, scope: Sequence[str], share: float) -> DataFrame:
    """Return each scope's best sellers up to a cumulative quantity ``share``, excluding the SKU that exceeds it."""
    quantities = (
        sum_sku_quantities(lines, scope)
        .drop("lines")
        .withColumnRenamed("sale_qtty", "quantity")
    )
    running_sum = F.col("running_sum")
    total = F.col("group_sum")
    top_skus = running_sum_within(quantities, scope, "quantity", [SKU]).filter(
        (total > 0) & (excess_over_share(running_sum, total, share) <= 0)
    )
    return top_skus.select(
        *scope,
        SKU,
        F.col("quantity").cast("double").alias("sale_qtty"),
        F.col("place").alias("sales_place"),
        (running_sum / total).alias("cum_ratio"),
    )


def filter_known_users(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("user_id") != GUEST_USER_ID)


def find_regular_customers(
    lines: DataFrame, scope: Sequence[str], min_orders: int, max_orders: int
) -> DataFrame:
    """Find non-guest users whose checkout count per scope is within bounds, excluding one-off buyers and resellers."""
    user_lines = filter_known_users(lines)
    counts = user_lines.groupBy(*scope, "user_id").agg(
        F.count_distinct("parent_sale_ord_id").alias("orders")
    )
    return counts.filter(F.col("orders").between(min_orders, max_orders)).drop("orders")


def filter_regular_customer_lines(
    lines: DataFrame, scope: Sequence[str], min_orders: int, max_orders: int
) -> DataFrame:
    """Keep lines of users who meet the ``find_regular_customers`` criteria. Each user's lines must fit in one task.

    The output is partitioned by customer, so the steps through basket numbering need no further shuffle.
    """
    window = Window.partitionBy("user_id", *scope)
    checkout = F.col("parent_sale_ord_id")
    checkout_rank = F.when(
        checkout.isNotNull(),
        F.dense_rank().over(window.orderBy(checkout.asc_nulls_last())),
    )
    with_counts = lines.withColumn("orders", checkout_rank).withColumn(
        "orders", F.max("orders").over(window)
    )
    return (
        filter_known_users(with_counts)
        .filter(F.col("orders").between(min_orders, max_orders))
        .drop("orders")
    )


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Keep order lines of non-guest users, excluding returns and gifts."""
    return filter_known_users(lines).filter("sale_qtty > 0 AND before_prefr_amount > 0")


def filter_full_price_lines(lines: DataFrame, min_paid_share: float) -> DataFrame:
    """Keep lines for which at least ``min_paid_share`` of the undiscounted amount was paid."""
    paid = cents("after_prefr_amount")
    full_price = cents("before_prefr_amount")
    return lines.filter(excess_over_share(paid, full_price, min_paid_share) >= 0)


def basket_lines(
    lines: DataFrame, scope: Sequence[str], basket_keys: Sequence[str], *item_cols: str
) -> DataFrame:
    """Sum quantity and ``amount_cents`` per basket, checkout, ``item_id`` and any extra ``item_cols``."""
    keys = dict.fromkeys(
        ["user_id", *scope, *basket_keys, "parent_sale_ord_id", "item_id", *item_cols]
    )
    by_item = lines.dropna(subset=list(basket_keys)).groupBy(*keys)
    return by_item.agg(
        F.sum("sale_qtty").alias("sale_qtty"),
        sum_cents("before_prefr_amount").alias("amount_cents"),
    )


def number_baskets(
    lines: DataFrame,
    scope: Sequence[str],
    basket_keys: Sequence[str],
    *,
    together: bool = False,
) -> DataFrame:
    """Add the per-customer basket sequence number ``seq``, the row's ``amount`` and the ``basket_amount``.

    Set ``together`` if the input is already partitioned by customer. Otherwise, baskets are pre-aggregated
    so that the customer window processes only one row per basket, regardless of basket size.
    """
    keys = ["user_id", *scope, *basket_keys]
    window = Window.partitionBy("user_id", *scope).orderBy(*basket_keys)
    total = F.sum("amount_cents")
    seq = F.dense_rank().over(window).cast("long")
    if together:
        numbered = lines.withColumns(
            {"basket_amount": total.over(Window.partitionBy(*keys)) / 100, "seq": seq}
        )
    else:
        totals = lines.groupBy(*keys).agg((total / 100).alias("basket_amount"))
        numbered = skew_join(lines, totals.withColumn("seq", seq), keys)
    return numbered.withColumn("amount", from_cents("amount_cents")).drop(
        "amount_cents"
    )


def aggregate_basket_items(
    baskets: DataFrame, scope: Sequence[str], *basket_cols: str
) -> DataFrame:
    """Aggregate across checkouts to one row per numbered basket and item, keeping ``basket_cols``."""
    keys = [*scope, "user_id", "seq"]
    sum_exprs = (F.sum(name).alias(name) for name in ("sale_qtty", "amount"))
    max_exprs = (F.max(name).alias(name) for name in ("basket_amount", *basket_cols))
    items = baskets.groupBy(*keys, "item_id").agg(*sum_exprs, *max_exprs)
    return items.select(
        *keys, *basket_cols, "item_id", "sale_qtty", "amount", "basket_amount"
    )


def order_counts(baskets: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Count distinct checkouts per scope as ``order_count``."""
    return baskets.groupBy(*scope).agg(
        F.count_distinct("parent_sale_ord_id").alias("order_count")
    )


def steady_items(
    lines: DataFrame,
    scope: Sequence[str],
    period: DateRange,
    min_sales: float,
    min_weeks: int,
) -> DataFrame:
    """Return items with sales above ``min_sales`` and a day of positive net sales in at least ``min_weeks`` weeks."""
    item_keys = [*scope, "item_id"]
    daily_sales = lines.groupBy(*item_keys, "sale_day").agg(
        sum_cents("before_prefr_amount").alias("sold")
    )
    # Count weeks as set bits in 64-week bitmasks to avoid the shuffle of a distinct count.
    weeks_sql = " + ".join(
        f"bit_count(bit_or(if(sold > 0 AND week div 64 = {mask_index}, shiftleft(1L, week % 64), 0)))"
        for mask_index in range((len(period.days) // 7 + 1) // 64 + 1)
    )
    by_item = daily_sales.withColumn(
        "week", week_number("sale_day", period.start)
    ).groupBy(*item_keys)
    totals = by_item.agg(
        F.expr("sum(sold) / 100 AS sale_amount"),
        F.expr(f"bigint({weeks_sql}) AS weeks_with_sales"),
    )
    return totals.filter(
        (F.col("sale_amount") > min_sales) & (F.col("weeks_with_sales") >= min_weeks)
    )


def find_switch_destinations(baskets: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the distinct items per scope that were bought after a customer's first basket."""
    return baskets.filter("seq > 1").select(*scope, "item_id").distinct()
