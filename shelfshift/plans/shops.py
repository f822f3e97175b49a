"""Daily shop similarity jobs and the reports derived from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import TOP_LIST_CATEGORIES
from shelfshift.concurrency import run_concurrently
from shelfshift.config import (
    BASE_MATCH_DATE,
    CLICK_LOG_DAYS,
    REPORT_DATE,
    RUN_DATE,
    SHOP_SALES_DAYS,
    DateRange,
)
from shelfshift.operators import browsing, shops
from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize, output_folder
from shelfshift.sources.catalog_tables import CatalogTable, Database
from shelfshift.sources.formats import ORC
from shelfshift.sources.tables import DatedTable
from shelfshift.sources.warehouse import Warehouse
from shelfshift.storage import Location

MAX_RANK_GAP = 10

BEST_SELLER_MONTH = DateRange(date(2017, 5, 1), date(2017, 5, 31))
BEST_SELLER_SHARE = 0.8


def substitution_table(out: Location, exclude_self: bool = False) -> DatedTable:
    schema = """
        from_shop_id string, from_shop_name string, from_shop_url string,
        to_shop_id string, to_shop_name string, to_shop_url string,
        page_views_switch bigint, from_shop_total_switch bigint, switch_prob double"""
    table_name = "shop_substitution_to_others" if exclude_self else "shop_substitution"
    return DatedTable(out / table_name, schema, format=ORC)


def overlap_table(out: Location) -> DatedTable:
    schema = """
        pop_vender_id1 string, shop_name1 string, shop_url_1 string,
        pop_vender_id2 string, shop_name2 string, shop_url_2 string,
        match_spu_num bigint, spu_num bigint, overlap_ratio double"""
    return DatedTable(out / "shop_spu_overlap", schema, format=ORC)


def volume_table(out: Location) -> DatedTable:
    schema = """
        vender_id string, gmv_rank bigint, similar_vender_id string, similar_vender_gmv_rank bigint,
        group_id string, mode string"""
    return DatedTable(out / "shop_volume_similarity", schema, format=ORC)


def count_top_shop_views(
    warehouse: Warehouse, load_dates: DateRange, shop_date: date
) -> DataFrame:
    """Count views per session for shops that were on a top list on ``shop_date``."""
    top_shops = shops.get_listed_shops(warehouse.snapshot("shop_snapshots", shop_date))
    return shops.count_shop_views(warehouse.loads("page_views", load_dates), top_shops)


def volume_neighbours(
    warehouse: Warehouse,
    report_dates: Sequence[date],
    shop_date: date,
    max_rank_gap: int = MAX_RANK_GAP,
) -> DataFrame:
    """Compute sales volume similarity for each report date, among the top shops as of ``shop_date``."""
    load_dates = DateRange(
        DateRange.through(min(report_dates), SHOP_SALES_DAYS).start, max(report_dates)
    )
    top_shops = shops.get_shops_with_sales(
        warehouse.snapshot("shop_snapshots", shop_date), TOP_LIST_CATEGORIES
    )
    rolling_sales = shops.compute_rolling_sales(
        warehouse.loads("shop_gmv", load_dates),
        top_shops,
        report_dates,
        SHOP_SALES_DAYS,
    )
    return shops.find_sales_rank_neighbours(rolling_sales, max_rank_gap)


def _compute_substitution(
    warehouse: Warehouse, run_date: date, exclude_self: bool = False
) -> DataFrame:
    view_counts = count_top_shop_views(
        warehouse, DateRange.before(run_date, CLICK_LOG_DAYS), run_date
    )
    pairs = browsing.count_view_pairs(
        materialize(view_counts, "view-counts"), shops.SHOP_SESSION_KEYS
    )
    return shops.shop_substitution(pairs, exclude_self)


def _read_latest_matches(warehouse: Warehouse, base_date: date) -> DataFrame:
    return warehouse.latest("shop_sku_matches", also=(base_date,))


def _build_substitution_report(
    warehouse: Warehouse, run_date: date, exclude_self: bool = False
) -> DataFrame:
    details = shops.get_shop_details(warehouse.snapshot("shop_snapshots", run_date))
    pairs = _compute_substitution(warehouse, run_date, exclude_self)
    for side in ("from_shop", "to_shop"):
        pairs = skew_join(
            pairs,
            details.toDF(f"{side}_id", f"{side}_name", f"{side}_url"),
            [f"{side}_id"],
            "left",
        )
    return pairs


def _build_overlap_report(
    warehouse: Warehouse, report_date: date, base_match_date: date
) -> DataFrame:
    urls = shops.get_shop_details(
        warehouse.snapshot("shop_snapshots", report_date)
    ).drop("name")
    pairs = shops.compute_product_overlap(
        _read_latest_matches(warehouse, base_match_date)
    )
    for side, join_key in enumerate(shops.SHOP_PAIR_KEYS, start=1):
        pairs = skew_join(
            pairs, urls.toDF(join_key, f"shop_url_{side}"), [join_key], "left"
        )
    return pairs


def _write_daily_partition(
    warehouse: Warehouse, table: DatedTable, df: DataFrame, day: date
) -> DataFrame:
    """Write and return the day's partition, marking it complete only if that day's shop snapshot exists."""
    write_fn = (
        table.replace if warehouse.has_snapshot("shop_snapshots", day) else table.write
    )
    write_fn(df, day)
    return table.read(day).drop("dt")


def shop_substitution_daily(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    exclude_self: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute substitution between top shops from sessions in the 91 days before the run date.

    Self-pairs are included by default and measure visitor retention. With ``exclude_self``,
    they are excluded and the result is written to a separate table.
    """
    warehouse = Warehouse(spark, data_dir)
    table = substitution_table(output_folder(spark, out_dir), exclude_self)
    return _write_daily_partition(
        warehouse,
        table,
        _build_substitution_report(warehouse, run_date, exclude_self),
        run_date,
    )


def shop_spu_overlap_daily(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    base_match_date: date = BASE_MATCH_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the share of each shop's matched products that another shop also sells."""
    warehouse = Warehouse(spark, data_dir)
    table = overlap_table(output_folder(spark, out_dir))
    return _write_daily_partition(
        warehouse,
        table,
        _build_overlap_report(warehouse, report_date, base_match_date),
        report_date,
    )


def shop_volume_similarity_daily(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    max_rank_gap: int = MAX_RANK_GAP,
    out_dir: str | None = None,
) -> DataFrame:
    """Find shops with a similar 32-day sales rank within each shop's main category and main brand."""
    warehouse = Warehouse(spark, data_dir)
    table = volume_table(output_folder(spark, out_dir))
    pairs = volume_neighbours(warehouse, [report_date], report_date, max_rank_gap)
    return _write_daily_partition(warehouse, table, pairs, report_date)


class _DailyResult(NamedTuple):
    """Specification of one output table of the daily run.

    Its ``dt`` is ``days_back`` days before the run date. The run summary sums column ``value`` by column ``shop``.
    """

    layout: Callable[[Location], DatedTable]
    rows_of: Callable[[date], DataFrame]
    days_back: int
    shop: str
    value: str


def daily_shop_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    database: str | None = None,
    days: int = 2,
    base_match_date: date = BASE_MATCH_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the three shop similarity jobs, write them to ORC catalog tables, and return per-shop totals.

    Processes ``days`` consecutive run dates ending on ``run_date``, so the previous day is reprocessed
    by default. If the database does not exist, it is created in ``out_dir``.
    """
    warehouse = Warehouse(spark, data_dir)
    out = output_folder(spark, out_dir)
    run_dates = DateRange.through(run_date, days).days
    target_db = Database.open(out, database)

    def build_overlap(day: date) -> DataFrame:
        return _build_overlap_report(warehouse, day, base_match_date)

    def build_volume_similarity(day: date) -> DataFrame:
        return volume_neighbours(warehouse, [day], day)

    build_substitution = partial(_build_substitution_report, warehouse)
    table_specs = {
        "shop_substitution_daily": _DailyResult(
            substitution_table,
            build_substitution,
            0,
            "from_shop_id",
            "page_views_switch",
        ),
        "shop_spu_overlap_daily": _DailyResult(
            overlap_table, build_overlap, 1, "pop_vender_id1", "match_spu_num"
        ),
        "shop_volume_similarity_daily": _DailyResult(
            volume_table,
            build_volume_similarity,
            1,
            "vender_id",
            "similar_vender_gmv_rank",
        ),
    }

    def write_and_summarize(table_name: str, spec: _DailyResult) -> DataFrame:
        table = CatalogTable(
            target_db, table_name, spec.layout(out).columns, format=ORC.name
        )
        partition_dates = [day - timedelta(days=spec.days_back) for day in run_dates]
        for day in partition_dates:
            warehouse.has_snapshot("shop_snapshots", day)
            # Materialize first, because Spark clears the partition before computing the rows that overwrite it.
            table.write(materialize(spec.rows_of(day), table_name), day)
        shop_id = F.col(spec.shop).alias("vender_id")
        by_shop = table.read(partition_dates).groupBy(
            F.lit(table_name).alias("result_name"), "dt", shop_id
        )
        return by_shop.agg(
            F.count("*").alias("row_count"), F.sum(spec.value).alias("value_sum")
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark,
            (partial(write_and_summarize, *entry) for entry in table_specs.items()),
        ),
    )


def shop_top_spus(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = BEST_SELLER_MONTH,
    share: float = BEST_SELLER_SHARE,
) -> DataFrame:
    """Return the top products that account for ``share`` (80% by default) of each shop's sales in ``period``."""
    return shops.select_top_products(
        Warehouse(spark, data_dir).loads("shop_gmv", period), share
    )


def shop_selling_overlap(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = BEST_SELLER_MONTH,
    share: float = BEST_SELLER_SHARE,
    base_match_date: date = BASE_MATCH_DATE,
) -> DataFrame:
    """Compute the share of each shop's best-selling products that another shop also offers."""
    matches = _read_latest_matches(Warehouse(spark, data_dir), base_match_date)
    return shops.compute_best_seller_overlap(
        matches, shop_top_spus(spark, data_dir, period, share)
    )


def shop_rival_scorecard(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    base_match_date: date = BASE_MATCH_DATE,
) -> DataFrame:
    """Combine the three shop similarity metrics to identify each shop's closest competitors."""
    warehouse = Warehouse(spark, data_dir)
    report_date = run_date - timedelta(days=1)
    metric_tasks = [
        partial(_compute_substitution, warehouse, run_date),
        lambda: shops.compute_product_overlap(
            _read_latest_matches(warehouse, base_match_date)
        ),
        partial(volume_neighbours, warehouse, [report_date], report_date),
    ]
    return shops.build_competitor_scorecard(*run_concurrently(spark, metric_tasks))


def matched_product_groups(
    spark: SparkSession, data_dir: str, base_match_date: date = BASE_MATCH_DATE
) -> DataFrame:
    """Resolve pairwise matches into groups of SKUs that represent the same product across shops."""
    return shops.resolve_product_groups(
        _read_latest_matches(Warehouse(spark, data_dir), base_match_date)
    )
