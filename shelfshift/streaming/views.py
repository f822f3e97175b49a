"""Streaming tables built from the clickstream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import SKU
from shelfshift.config import RUN_DATE
from shelfshift.operators import browsing, shops
from shelfshift.operators.browsing import SESSION_KEY
from shelfshift.plans.incremental import ShopViewPairs
from shelfshift.scratch import output_folder
from shelfshift.sources.merged_table import MergedTable
from shelfshift.sources.warehouse import Warehouse
from shelfshift.streaming.runner import StreamOptions, consume

_SESSION_DDL = "session_id string, bs string, request_dt date"
_TIME_DDL = "first_view timestamp_ntz, last_view timestamp_ntz"


def _first_and_last_view() -> list[Column]:
    return [
        F.min("first_view").alias("first_view"),
        F.max("last_view").alias("last_view"),
    ]


def _merge_pages(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SESSION_KEY, SKU, "shop").agg(
        F.sum("views").alias("views"), *_first_and_last_view()
    )


def _summarise(pages: DataFrame) -> DataFrame:
    return pages.groupBy(*SESSION_KEY).agg(
        F.sum("views").alias("views"),
        F.count_distinct(SKU).alias("skus"),
        F.count_distinct("shop").alias("shops"),
        *_first_and_last_view(),
    )


def _merge_sessions(rows: DataFrame) -> DataFrame:
    """Merge the summaries of each session. Counts never decrease, so the maximum is the latest value."""
    max_exprs = (F.max(name).alias(name) for name in ("views", "skus", "shops"))
    return rows.groupBy(*SESSION_KEY).agg(*max_exprs, *_first_and_last_view())


def stream_click_sessions(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = StreamOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain a summary per browsing session, the grain at which switching is counted, to help detect crawlers."""
    state_dir = output_folder(spark, out_dir) / "click_sessions"
    page_schema = (
        f"{_SESSION_DDL}, {SKU} bigint, shop string, views bigint, {_TIME_DDL}"
    )
    pages_table = MergedTable(
        state_dir / "pages", page_schema, _merge_pages, period="request_dt"
    )
    session_schema = (
        f"{_SESSION_DDL}, views bigint, skus bigint, shops bigint, {_TIME_DDL}"
    )
    sessions_table = MergedTable(
        state_dir / "sessions", session_schema, _merge_sessions
    )

    def process_batch(rows: DataFrame, batch_name: str) -> None:
        views = browsing.session_views(rows).selectExpr(
            *SESSION_KEY,
            SKU,
            "nullif(pop_vender_id, '') AS shop",
            "1 AS views",
            "request_tm AS first_view",
            "request_tm AS last_view",
        )
        new_pages = pages_table.apply(batch_name, views)
        sessions_table.apply(
            batch_name,
            _summarise(
                new_pages.unionByName(
                    pages_table.earlier_rows(batch_name, new_pages.select(*SESSION_KEY))
                )
            ),
        )

    consume(Warehouse(spark, data_dir), "page_views", state_dir, process_batch, options)
    return sessions_table.read()


def stream_shop_substitution(
    spark: SparkSession,
    data_dir: str,
    shop_date: date = RUN_DATE,
    options: StreamOptions = StreamOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update substitution between the top shops on ``shop_date`` as page views arrive."""
    warehouse = Warehouse(spark, data_dir)
    listed_shops = shops.get_listed_shops(
        warehouse.snapshot("shop_snapshots", shop_date)
    )
    state = ShopViewPairs(
        output_folder(spark, out_dir) / "live_shop_substitution" / str(shop_date)
    )

    def process_batch(rows: DataFrame, batch_name: str) -> None:
        state.apply(batch_name, shops.count_shop_views(rows, listed_shops))

    consume(warehouse, "page_views", state.location, process_batch, options)
    return state.substitution().drop("from_shop_total_switch")
