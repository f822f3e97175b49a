"""Profit rates from the daily ledger. Each ``ledger`` row includes its SKU's category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SKU
from shelfshift.functions.numbers import EPSILON, sum_cents
from shelfshift.operators.joins import skew_join

Tiers = Sequence[tuple[int, float, float]]

# (minimum usable rows per SKU, number of lowest rates to drop, number of highest rates to drop)
TRIM_TIERS = ((0, 0, 0), (5, 1, 1), (13, 3, 2))

# (minimum usable rows per category, standard deviations allowed below the mean, and above the mean)
BOUND_TIERS = (
    (0, 1.0, 2.0),
    (500, 1.25, 2.25),
    (15_000, 1.75, 2.75),
    (35_000, 2.0, 2.75),
)

_PROFIT_RATE_SQL = "try_divide(100 * net_profit, gmv)"


def _select_tier(count_column: str, tiers: Tiers) -> Column:
    """Return the ``low`` and ``high`` settings of the highest tier whose minimum count is met."""
    highest_first = sorted(tiers, reverse=True)
    cases = (
        f"WHEN {count_column} >= {min_count} THEN ({low}D AS low, {high}D AS high)"
        for min_count, low, high in highest_first
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def observed_profit(ledger: DataFrame) -> DataFrame:
    """Compute each SKU's mean daily net profit and mean profit rate in percent, including outliers."""
    return ledger.groupBy(CATEGORY, SKU).agg(
        F.count("*").alias("row_count"),
        F.avg("net_profit").alias("net_profit"),
        F.avg(F.expr(_PROFIT_RATE_SQL)).alias("profit_rate"),
    )


def usable_rates(ledger: DataFrame) -> DataFrame:
    """Return the profit ``rate`` for each valid day: GMV above 1 and a nonzero net profit below GMV."""
    valid_rows = ledger.filter("gmv > 1 AND net_profit < gmv AND net_profit <> 0")
    return valid_rows.selectExpr(CATEGORY, SKU, f"{_PROFIT_RATE_SQL} AS rate")


def compute_trimmed_rates(rates: DataFrame, tiers: Tiers = TRIM_TIERS) -> DataFrame:
    """Compute the mean (``plain_rate``) and trimmed mean (``trimmed_rate``) of each SKU's daily rates.

    Extreme rates are selected with a top-k window, which Spark prunes before the shuffle, and subtracted
    from the total. Integer parts sum exactly and are kept separate from fractional parts, so subtracting
    a large outlier leaves no rounding error.
    """
    rate_parts = ("rint(rate) AS whole", "rate - rint(rate) AS rest")
    totals = (
        rates.selectExpr("*", *rate_parts)
        .groupBy(CATEGORY, SKU)
        .agg(
            F.count("*").alias("usable_rows"),
            F.sum("whole").alias("all_whole"),
            F.sum("rest").alias("all_rest"),
        )
    )
    totals = totals.withColumn("trim", _select_tier("usable_rows", tiers))

    tail_window = Window.partitionBy(SKU, "is_low").orderBy(
        F.expr("if(is_low, rate, -rate)")
    )
    max_trim = max(max(low, high) for _, low, high in tiers)
    extremes = (
        rates.selectExpr(SKU, "rate", "explode(array(true, false)) AS is_low")
        .withColumn("depth", F.row_number().over(tail_window))
        .filter(F.col("depth") <= max(max_trim, 1))
    )
    drop_flag_sql = "int(depth <= if(is_low, trim.low, trim.high)) AS dropped"
    flagged = totals.join(extremes, SKU).selectExpr("*", *rate_parts, drop_flag_sql)
    trimmed_sum_sql = "(max(all_whole) - sum(dropped * whole)) + (max(all_rest) - sum(dropped * rest))"
    return flagged.groupBy(CATEGORY, SKU, "usable_rows").agg(
        F.expr("max(all_whole + all_rest) / usable_rows AS plain_rate"),
        F.expr(
            f"try_divide({trimmed_sum_sql}, usable_rows - sum(dropped)) AS trimmed_rate"
        ),
    )


def build_rate_labels(
    rates: DataFrame, trim_above: int = 5000, tiers: Tiers = TRIM_TIERS
) -> DataFrame:
    """Build each SKU's ``profit_rate`` training label, trimmed in categories with more than ``trim_above`` rows.

    Zero rates are excluded because their percentage error is undefined.
    """
    category_sizes = rates.groupBy(CATEGORY).agg(
        (F.count("*") > trim_above).alias("is_large")
    )
    labels = skew_join(compute_trimmed_rates(rates, tiers), category_sizes, [CATEGORY])
    labels = labels.withColumn(
        "profit_rate", F.expr("if(is_large, trimmed_rate, plain_rate)")
    )
    return labels.drop("is_large").filter(F.abs("profit_rate") >= EPSILON)


def compute_bounded_rates(rates: DataFrame, tiers: Tiers = BOUND_TIERS) -> DataFrame:
    """Compute each SKU's mean rate, excluding days outside its category's outlier bounds."""
    category_stats = rates.groupBy(CATEGORY).agg(
        F.count("*").alias("rows"),
        F.avg("rate").alias("mean"),
        F.stddev_pop("rate").alias("deviation"),
    )
    bounds = category_stats.withColumn("width", _select_tier("rows", tiers)).selectExpr(
        CATEGORY,
        "mean - width.low * deviation AS lower_bound",
        "mean + width.high * deviation AS upper_bound",
    )
    in_bounds = F.expr("least(rate - lower_bound, upper_bound - rate)") > EPSILON
    by_sku = skew_join(rates, bounds, [CATEGORY]).groupBy(CATEGORY, SKU)
    return by_sku.agg(
        F.max("lower_bound").alias("lower_bound"),
        F.max("upper_bound").alias("upper_bound"),
        F.count_if(in_bounds).alias("kept_rows"),
        F.count_if(~in_bounds).alias("dropped_rows"),
        F.avg(F.when(in_bounds, F.col("rate"))).alias("profit_rate"),
    )


def compute_rate_quantiles(
    rates: DataFrame, quantiles: Mapping[str, float], accuracy: int = 1000
) -> DataFrame:
    """Compute named approximate quantiles of each category's rates, with a rank error of 1 / ``accuracy``."""
    estimates = F.percentile_approx("rate", list(quantiles.values()), accuracy)
    return rates.groupBy(CATEGORY).agg(
        F.count("*").alias("usable_rows"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def compute_margin_rates(skus: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each SKU's margin as total profit divided by total sales.

    SKUs without sales fall back to the category margin, or to 0 if their total profit is zero.
    """
    sku_totals = ledger.groupBy(CATEGORY, SKU).agg(
        sum_cents("net_profit").alias("profit"), sum_cents("gmv").alias("sales")
    )
    category_rates = sku_totals.groupBy(CATEGORY).agg(
        F.expr("try_divide(sum(profit), sum(sales)) AS category_rate")
    )
    rate_sql = "CASE WHEN sales <> 0 THEN profit / sales WHEN profit = 0 THEN 0D ELSE category_rate END"
    joined = skew_join(
        skus.join(sku_totals, [CATEGORY, SKU], "left"),
        category_rates,
        [CATEGORY],
        "left",
    )
    return joined.selectExpr(
        CATEGORY, SKU, "category_rate", f"{rate_sql} AS margin_rate"
    )
