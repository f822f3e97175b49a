"""Streaming tables built from the order feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SKU
from shelfshift.config import RunConfig
from shelfshift.functions.dates import calendar_day, week_number
from shelfshift.functions.numbers import cents, sum_or_zero
from shelfshift.functions.text import repair_nul
from shelfshift.operators import baskets, customers, switching
from shelfshift.operators.customers import ORDER_LINE_KEY
from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize, output_folder
from shelfshift.sources.merged_table import MergedTable
from shelfshift.sources.schemas import TABLE_SCHEMAS
from shelfshift.sources.warehouse import Warehouse
from shelfshift.storage import Location
from shelfshift.streaming.runner import StreamOptions, consume

_VALID_ORDER_FILTER = "sale_ord_valid_flag = 1"

# Store spend as a decimal so that retracting a pair cancels it exactly, with no rounding error.
_SPEND_DECIMAL_TYPE = "decimal(38, 22)"


def quarantine_table(output_root: Location) -> MergedTable:
    """Return the table of valid order lines missing a user ID, parent order ID or timestamp, stored as received."""
    return MergedTable(
        output_root / "clean_orders" / "quarantine", TABLE_SCHEMAS["order_lines"]
    )


def stream_order_dedupe(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = StreamOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Deduplicate valid order lines, however late the duplicates arrive, and quarantine incomplete lines."""
    output_root = output_folder(spark, out_dir)
    state_dir = output_root / "clean_orders"
    schema = """
        user_id string, parent_sale_ord_id bigint, item_sku_id bigint, sale_ord_id bigint, sale_day date,
        sale_qtty double, after_prefr_amount double"""
    lines_table = MergedTable(
        state_dir / "lines", schema, period="sale_day", key="sale_ord_id"
    )
    quarantine = quarantine_table(output_root)

    def process_batch(rows: DataFrame, batch_name: str) -> None:
        is_incomplete = F.expr(
            "user_id IS NULL OR parent_sale_ord_id IS NULL OR sale_ord_tm IS NULL"
        )
        valid_lines = rows.filter(_VALID_ORDER_FILTER)
        quarantine.apply(batch_name, valid_lines.filter(is_incomplete))
        complete_lines = valid_lines.filter(~is_incomplete).withColumns(
            {
                "user_id": repair_nul(F.col("user_id")),
                "sale_day": calendar_day("sale_ord_tm"),
            }
        )
        deduped = customers.deduplicate_order_lines(
            complete_lines.select(*ORDER_LINE_KEY, "sale_qtty", "after_prefr_amount")
        )
        existing_lines = lines_table.earlier_rows(
            batch_name, complete_lines.select(*ORDER_LINE_KEY)
        )
        lines_table.apply(
            batch_name, deduped.join(existing_lines, list(ORDER_LINE_KEY), "left_anti")
        )

    consume(
        Warehouse(spark, data_dir), "order_lines", state_dir, process_batch, options
    )
    return lines_table.read()


def _merge_days(rows: DataFrame) -> DataFrame:
    sum_exprs = (
        sum_or_zero(name).alias(name)
        for name in ("line_count", "sale_qtty", "sale_cents")
    )
    return rows.groupBy(SKU, "week_no", "sale_day").agg(*sum_exprs)


def _summarise_weeks(daily_sales: DataFrame) -> DataFrame:
    return daily_sales.groupBy(SKU, "week_no").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("sale_qtty").alias("sale_qtty"),
        F.expr("sum(sale_cents) / 100 AS sale_amount"),
        F.expr("int(count_if(sale_cents > 0)) AS selling_days"),
    )


def _merge_weeks(rows: DataFrame) -> DataFrame:
    """Keep the latest row per SKU and week, ordering by ``line_count`` since every update increases it."""
    latest_exprs = (
        F.max_by(name, "line_count").alias(name)
        for name in ("sale_qtty", "sale_amount", "selling_days")
    )
    return rows.groupBy(SKU, "week_no").agg(
        F.max("line_count").alias("line_count"), *latest_exprs
    )


def stream_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    first_day: date = RunConfig().period.start,
    options: StreamOptions = StreamOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally aggregate weekly sales per SKU. Week 1 starts on ``first_day``."""
    state_dir = output_folder(spark, out_dir) / "weekly_sales" / str(first_day)
    base_schema = f"{SKU} bigint, week_no int, line_count bigint, sale_qtty double"
    daily_table = MergedTable(
        state_dir / "days",
        f"{base_schema}, sale_day date, sale_cents bigint",
        _merge_days,
        period="week_no",
    )
    weekly_table = MergedTable(
        state_dir / "weeks",
        f"{base_schema}, sale_amount double, selling_days int",
        _merge_weeks,
    )

    def process_batch(rows: DataFrame, batch_name: str) -> None:
        valid_lines = rows.filter(_VALID_ORDER_FILTER).withColumn(
            "sale_day", calendar_day("sale_ord_tm")
        )
        lines = valid_lines.filter(F.col("sale_day") >= first_day).withColumns(
            {
                "week_no": week_number("sale_day", first_day),
                "line_count": F.lit(1),
                "sale_cents": cents("before_prefr_amount"),
            }
        )
        new_sales = daily_table.apply(batch_name, lines)
        affected_weeks = new_sales.unionByName(
            daily_table.earlier_rows(batch_name, new_sales.select(SKU, "week_no"))
        )
        weekly_table.apply(
            batch_name, _summarise_weeks(daily_table.merge(affected_weeks))
        )

    consume(
        Warehouse(spark, data_dir), "order_lines", state_dir, process_batch, options
    )
    return weekly_table.read()


def _merge_basket_items(rows: DataFrame, *history: str) -> DataFrame:
    by_item = rows.groupBy("user_id", CATEGORY, *history, "sale_day", "item_id")
    return by_item.agg(F.sum("amount_cents").alias("amount_cents"))


def _merge_transitions(rows: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("transitions", "spendswitch"))
    return (
        rows.groupBy(CATEGORY, *switching.PAIR_KEYS)
        .agg(*sum_exprs)
        .filter("transitions <> 0 OR spendswitch <> 0")
    )


def _find_adjacent_baskets(
    existing_items: DataFrame, new_items: DataFrame
) -> DataFrame:
    """Return existing baskets that the new items update or are adjacent to. Only their transitions can change."""
    customer_keys = ["user_id", CATEGORY]
    basket_keys = [*customer_keys, "sale_day"]
    rows = existing_items.selectExpr(*basket_keys, "false AS is_new").union(
        new_items.selectExpr(*basket_keys, "true")
    )
    basket_days = rows.groupBy(*basket_keys).agg(F.max("is_new").alias("is_new"))
    adjacent_window = (
        Window.partitionBy(*customer_keys).orderBy("sale_day").rowsBetween(-1, 1)
    )
    affected_baskets = basket_days.withColumn(
        "is_affected", F.max("is_new").over(adjacent_window)
    ).filter("is_affected")
    return skew_join(existing_items, affected_baskets, basket_keys, "left_semi")


def _compute_signed_transitions(histories: DataFrame) -> DataFrame:
    """Compute the transitions in each basket history, weighted by that history's ``sign``."""
    group_cols = [CATEGORY, "sign"]
    items = _merge_basket_items(histories, "sign")
    numbered_baskets = materialize(
        baskets.number_baskets(items, group_cols, ["sale_day"]).drop("sale_day"),
        "baskets",
    )
    return switching.build_basket_pairs(
        numbered_baskets, group_cols, [switching.NEXT_BASKET]
    ).selectExpr(
        CATEGORY,
        *switching.PAIR_KEYS,
        "sign AS transitions",
        f"CAST(sign * worth AS {_SPEND_DECIMAL_TYPE}) AS spendswitch",
    )


def stream_basket_transitions(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = StreamOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally aggregate the spend switched between consecutive baskets.

    A late-arriving order may fall between two existing baskets, so each batch retracts the previous
    transitions around its baskets and adds the recomputed ones. Unchanged transitions cancel out.
    """
    state_dir = output_folder(spark, out_dir) / "basket_transitions"
    item_schema = f"user_id string, {CATEGORY} string, sale_day date, item_id bigint, amount_cents bigint"
    items_table = MergedTable(
        state_dir / "baskets", item_schema, _merge_basket_items, key="user_id"
    )
    pair_schema = (
        f"{CATEGORY} string, from_item_id bigint, item_id bigint, transitions bigint"
    )
    pairs_table = MergedTable(
        state_dir / "pairs",
        f"{pair_schema}, spendswitch {_SPEND_DECIMAL_TYPE}",
        _merge_transitions,
    )

    def process_batch(rows: DataFrame, batch_name: str) -> None:
        purchases = (
            baskets.filter_purchases(rows.filter(_VALID_ORDER_FILTER))
            .dropna(subset=[CATEGORY, "sale_ord_tm"])
            .select(
                "user_id",
                CATEGORY,
                calendar_day("sale_ord_tm").alias("sale_day"),
                F.col(SKU).alias("item_id"),
                cents("before_prefr_amount").alias("amount_cents"),
            )
        )
        new_items = items_table.apply(batch_name, purchases)
        existing_items = _find_adjacent_baskets(
            items_table.earlier_rows(batch_name, new_items.select("user_id", CATEGORY)),
            new_items,
        )
        signed_items = new_items.selectExpr("*", "1 AS sign").unionByName(
            existing_items.selectExpr("*", "explode(array(1, -1)) AS sign")
        )
        pairs_table.apply(batch_name, _compute_signed_transitions(signed_items))

    consume(
        Warehouse(spark, data_dir), "order_lines", state_dir, process_batch, options
    )
    return pairs_table.read().withColumn(
        "spendswitch", F.col("spendswitch").cast("double")
    )
