"""Streaming tables built from the candidate SKU and shop sales feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY
from shelfshift.config import SHOP_SALES_DAYS
from shelfshift.functions.numbers import from_cents, sum_cents
from shelfshift.scratch import output_folder
from shelfshift.sources.merged_table import MergedTable
from shelfshift.sources.schemas import TABLE_SCHEMAS
from shelfshift.sources.warehouse import Warehouse
from shelfshift.streaming.runner import StreamOptions, consume


def _merge_candidates(rows: DataFrame) -> DataFrame:
    listing = F.struct("web_id", "sku_name", CATEGORY, "rival_price", "dt", "row_seq")
    merged = rows.groupBy("sku_id").agg(
        F.max_by(listing, F.struct("dt", "row_seq")).alias("latest"),
        F.sum("versions").alias("versions"),
    )
    return merged.select("sku_id", "latest.*", "versions")


def stream_candidate_upsert(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = StreamOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest listing for each candidate SKU, regardless of arrival order."""
    state_dir = output_folder(spark, out_dir) / "current_candidates"
    table = MergedTable(
        state_dir / "skus",
        f"{TABLE_SCHEMAS['candidate_skus']}, versions bigint",
        _merge_candidates,
    )

    def process_batch(rows: DataFrame, batch_name: str) -> None:
        table.apply(batch_name, rows.withColumn("versions", F.lit(1)))

    consume(
        Warehouse(spark, data_dir), "candidate_skus", state_dir, process_batch, options
    )
    return table.read().drop("row_seq")


def _merge_windows(rows: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("row_count", "gmv_cents"))
    return rows.groupBy("vender_id", "cid3", "window_end").agg(*sum_exprs)


def stream_shop_gmv_windows(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = StreamOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the trailing 32-day GMV per shop and category, which is used to rank shops."""
    state_dir = output_folder(spark, out_dir) / "shop_sales_windows"
    schema = "vender_id string, cid3 string, window_end date, row_count bigint, gmv_cents bigint"
    windows_table = MergedTable(state_dir / "windows", schema, _merge_windows)

    def process_batch(rows: DataFrame, batch_name: str) -> None:
        # Pre-aggregate by day to avoid exploding every raw row into 32 windows.
        by_day = rows.filter("cid3 IS NOT NULL AND gmv IS NOT NULL").groupBy(
            "vender_id", "cid3", "dt"
        )
        daily_totals = by_day.agg(
            F.count("*").alias("row_count"), sum_cents("gmv").alias("gmv_cents")
        )
        window_ends = F.explode(F.sequence("dt", F.date_add("dt", SHOP_SALES_DAYS - 1)))
        windows_table.apply(
            batch_name, daily_totals.withColumn("window_end", window_ends)
        )

    consume(Warehouse(spark, data_dir), "shop_gmv", state_dir, process_batch, options)
    return (
        windows_table.read()
        .withColumn("gmv", from_cents("gmv_cents"))
        .drop("gmv_cents")
    )
