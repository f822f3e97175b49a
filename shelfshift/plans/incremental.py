"""Incremental jobs that update tables per load or per day and can resume after an interrupted run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SKU
from shelfshift.concurrency import run_concurrently
from shelfshift.config import CLICK_LOG_DAYS, REPORT_DATE, RUN_DATE, DateRange, require
from shelfshift.operators import browsing, shops
from shelfshift.operators.dedupe import nulls_last
from shelfshift.plans.shops import (
    shop_substitution_daily,
    substitution_table,
    count_top_shop_views,
    volume_neighbours,
    volume_table,
)
from shelfshift.scratch import output_folder
from shelfshift.sources.merged_table import MergedTable
from shelfshift.sources.warehouse import Warehouse
from shelfshift.storage import Location

# Tie-breakers for versions of an order line with the same load date: keep the row with the smallest values.
_LINE_VALUE_COLUMNS = (
    "sale_ord_valid_flag",
    "sale_qtty",
    "before_prefr_amount",
    "after_prefr_amount",
    "user_id",
)


def _merge_order_lines(rows: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.unix_date("dt"), nulls_last(_LINE_VALUE_COLUMNS))
    merged = rows.groupBy("sale_ord_id", SKU).agg(
        F.min_by(F.struct("user_id", *_LINE_VALUE_COLUMNS[:-1]), sort_key).alias(
            "line"
        ),
        F.min("first_dt").alias("first_dt"),
        F.max("dt").alias("dt"),
    )
    return merged.select("sale_ord_id", SKU, "line.*", "first_dt", "dt")


def current_order_lines(out: Location) -> MergedTable:
    schema = """
        sale_ord_id bigint, item_sku_id bigint, user_id string, sale_ord_valid_flag int, sale_qtty double,
        before_prefr_amount double, after_prefr_amount double, first_dt date, dt date"""
    return MergedTable(out / "current_order_lines", schema, _merge_order_lines)


def order_lines_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the monthly order loads into a table that holds the latest version of each order line.

    A load is identified by its month, latest date and row count, so a month with new rows is merged again.
    """
    lines = (
        Warehouse(spark, data_dir)
        .table("order_lines")
        .withColumn("first_dt", F.col("dt"))
    )
    table = current_order_lines(output_folder(spark, out_dir))
    loads = (
        lines.groupBy(F.trunc("dt", "month")).agg(F.max("dt"), F.count("*")).collect()
    )
    for month, last_day, row_count in sorted(loads):
        table.apply(
            f"load-{last_day}-{row_count}",
            lines.filter(DateRange(month, last_day).holds("dt")),
        )
    return table.read()


def shop_volume_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date = REPORT_DATE - timedelta(days=6),
    last_date: date = REPORT_DATE,
    shop_date: date = REPORT_DATE,
    dates_per_pass: int = 7,
    redo_finished: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the daily shop volume similarity table for a range of report dates.

    All dates use the top shops as of ``shop_date``, regardless of batching. Their windows overlap, so
    several dates share one scan of the sales data. Completed dates are skipped unless ``redo_finished`` is set.
    """
    warehouse = Warehouse(spark, data_dir)
    table = volume_table(output_folder(spark, out_dir))
    dates = DateRange(first_date, last_date).days
    pending_dates = [
        day for day in dates if redo_finished or not table.is_finished(day)
    ]
    if pending_dates and not warehouse.has_snapshot("shop_snapshots", shop_date):
        pending_dates = []
    for start in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[start : start + dates_per_pass]
        table.replace_days(
            volume_neighbours(warehouse, batch_dates, shop_date), batch_dates
        )
    result = table.read_days(dates)
    return result.select("dt", *result.drop("dt").columns)


@dataclass(frozen=True)
class ShopViewPairs:
    """Persisted view pair counts between shops, with the per-session counts needed for incremental updates."""

    location: Location

    @cached_property
    def sessions(self) -> MergedTable:
        def merge_view_counts(rows: DataFrame) -> DataFrame:
            counts = rows.groupBy(*shops.SHOP_SESSION_KEYS, "item_id").agg(
                F.sum("views").alias("views")
            )
            return counts.filter("views <> 0")

        schema = f"session_id string, bs string, request_dt date, {CATEGORY} string, item_id string, views bigint"
        return MergedTable(
            self.location / "sessions", schema, merge_view_counts, period="request_dt"
        )

    @cached_property
    def pairs(self) -> MergedTable:
        def merge_pair_counts(rows: DataFrame) -> DataFrame:
            total = F.sum("page_views_switch").alias("page_views_switch")
            return (
                rows.groupBy("src_item_id", "dst_item_id")
                .agg(total)
                .filter("page_views_switch <> 0")
            )

        schema = "src_item_id string, dst_item_id string, page_views_switch bigint"
        return MergedTable(self.location / "pairs", schema, merge_pair_counts)

    def apply(self, batch_id: str, view_counts: DataFrame) -> None:
        """Apply view count deltas and update the pair counts of the affected sessions. Negative counts retract views."""
        if self.pairs.has(batch_id):
            return
        deltas = self.sessions.apply(batch_id, view_counts)
        if self.sessions.is_first(batch_id):
            self.pairs.apply(
                batch_id, browsing.count_view_pairs(deltas, shops.SHOP_SESSION_KEYS)
            )
        else:
            previous_counts = self.sessions.earlier_rows(
                batch_id, deltas.select(*shops.SHOP_SESSION_KEYS)
            )
            self.pairs.apply(
                batch_id,
                browsing.compute_view_pair_deltas(
                    previous_counts, deltas, shops.SHOP_SESSION_KEYS
                ),
            )

    def substitution(self) -> DataFrame:
        return shops.shop_substitution(self.pairs.read())


def _bootstrap_from_daily_result(
    state: ShopViewPairs, warehouse: Warehouse, out: Location, base_date: date
) -> None:
    """Initialise the state with the daily job's pair counts and their sessions, running that job if needed."""
    views = count_top_shop_views(
        warehouse, DateRange.before(base_date, CLICK_LOG_DAYS), base_date
    )
    steps = [partial(state.sessions.apply, str(base_date), views)]
    if not substitution_table(out).is_finished(base_date):
        steps.append(
            partial(
                shop_substitution_daily,
                warehouse.spark,
                warehouse.root,
                base_date,
                out_dir=out.path,
            )
        )
    run_concurrently(warehouse.spark, steps)
    daily_result = (
        substitution_table(out).read(base_date).filter("from_shop_id <= to_shop_id")
    )
    pair_counts = daily_result.selectExpr(
        "from_shop_id AS src_item_id", "to_shop_id AS dst_item_id", "page_views_switch"
    )
    state.pairs.apply(str(base_date), pair_counts)


def shop_substitution_rolling(
    spark: SparkSession,
    data_dir: str,
    base_date: date = RUN_DATE,
    run_date: date = RUN_DATE + timedelta(days=3),
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the daily shop substitution result from ``base_date`` to ``run_date``.

    Each day slides the window by adding one load and retracting the oldest, recomputing pairs only for the
    affected sessions. The top shops are fixed as of ``base_date``.
    """
    warehouse = Warehouse(spark, data_dir)
    out = output_folder(spark, out_dir)
    state = ShopViewPairs(out / "shop_substitution_rolling" / str(base_date))
    days = DateRange(base_date, run_date).days
    require(
        not state.pairs.has(str(run_date + timedelta(days=1))),
        f"the counts are already past {run_date}",
    )

    if not state.pairs.has(str(base_date)):
        _bootstrap_from_daily_result(state, warehouse, out, base_date)
    for day in days[1:]:
        new_views = count_top_shop_views(warehouse, DateRange.before(day, 1), base_date)
        expired_views = count_top_shop_views(
            warehouse,
            DateRange.before(day - timedelta(days=CLICK_LOG_DAYS), 1),
            base_date,
        )
        state.apply(
            str(day),
            new_views.unionByName(expired_views.withColumn("views", -F.col("views"))),
        )
    return state.substitution()
