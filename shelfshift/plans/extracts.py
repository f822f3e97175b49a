"""Extract a run's inputs from the warehouse and check the data quality of the source feeds."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, CATEGORY_LEVELS, GUEST_USER_ID, SKU
from shelfshift.concurrency import run_concurrently
from shelfshift.config import (
    CLICK_LOG_DAYS,
    REPORT_DATE,
    RUN_DATE,
    DateRange,
    RunConfig,
)
from shelfshift.operators import browsing, catalog, profiling
from shelfshift.scratch import output_folder
from shelfshift.sources.formats import PLAIN_TEXT_WITH_HEADER
from shelfshift.sources.inputs import (
    EXTRACT_TABLES,
    CATEGORY_PARTITION_COLUMN,
    SHARED_CATEGORY,
    SHARED_EXTRACT,
    CategoryInputs,
    staged_table,
)
from shelfshift.sources.run_log import (
    FAILED,
    FINISHED,
    SKIPPED,
    Outcome,
    RunLog,
    describe_error,
)
from shelfshift.sources.tables import DatedTable
from shelfshift.sources.warehouse import Warehouse
from shelfshift.storage import Location

_ORDER_EXTRACT_SCHEMA = """
    user_id string, parent_sale_ord_id bigint, item_sku_id bigint, sale_ord_id bigint,
    sale_ord_tm timestamp_ntz, sale_qtty double, after_prefr_amount double, before_prefr_amount double"""

_SKU_EXPORT_SCHEMA = """
    item_sku_id bigint, sku_name string, sku_status_cd int, wt double, spu_id bigint,
    item_third_cate_cd string, dt date, sku_type string"""


def staging_folder(out: Location) -> Location:
    return out / "staging"


def staging_log(out: Location, end_date: date) -> RunLog:
    return RunLog(out / "logs" / str(end_date) / "extracts")


def stage_inputs(inputs: CategoryInputs, out: Location) -> None:
    """Stage all extracts and log each outcome. A failure is raised only after the other extracts finish."""
    run_concurrently(
        inputs.spark,
        (partial(_stage_extract, inputs, out, name) for name in EXTRACT_TABLES),
    )


def _stage_extract(inputs: CategoryInputs, out: Location, name: str) -> None:
    table = staged_table(staging_folder(out), name)
    end_date = inputs.end_date
    run_log = staging_log(out, end_date)
    if name == SHARED_EXTRACT and table.is_finished(end_date):
        run_log.record(name, Outcome(SKIPPED, "already staged for this end date"))
        return
    try:
        df = inputs.extract(name)
        if name == SHARED_EXTRACT:
            save = (
                table.replace
                if inputs.warehouse.has_snapshot(EXTRACT_TABLES[name], end_date)
                else table.write
            )
            save(
                df.withColumn(CATEGORY_PARTITION_COLUMN, F.lit(SHARED_CATEGORY)),
                end_date,
            )
        else:
            inputs.store(
                table, df.withColumn(CATEGORY_PARTITION_COLUMN, F.col(CATEGORY))
            )
    except Exception as error:
        run_log.record(name, Outcome(FAILED, describe_error(error)))
        raise
    run_log.record(name, Outcome(FINISHED))


def stage_category_inputs(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    out_dir: str | None = None,
) -> DataFrame:
    """Stage each category's inputs for the run and return row counts per extract and category."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    out = output_folder(spark, out_dir)
    stage_inputs(inputs, out)

    def read_staged_extract(name: str) -> DataFrame:
        categories = None if name == SHARED_EXTRACT else inputs.result_categories
        df = staged_table(staging_folder(out), name).read(run.end_date, categories)
        return df.select(
            F.lit(name).alias("extract_name"),
            F.col(CATEGORY_PARTITION_COLUMN).alias(CATEGORY),
        )

    staged_dfs = run_concurrently(
        spark, (partial(read_staged_extract, name) for name in EXTRACT_TABLES)
    )
    by_extract = reduce(DataFrame.unionByName, staged_dfs).groupBy(
        "extract_name", CATEGORY
    )
    return by_extract.agg(F.count("*").alias("row_count"))


def extract_orders(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    out_dir: str | None = None,
) -> DataFrame:
    """Write the period's valid order lines, partitioned by category, and read them back."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    location = output_folder(spark, out_dir) / "order_extract"
    table = DatedTable(
        location, _ORDER_EXTRACT_SCHEMA, by=(CATEGORY,), date_column="end_date"
    )
    inputs.store(table, inputs.extract("orders"))
    return inputs.stored(table).drop("end_date")


def extract_sku_types(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    out_dir: str | None = None,
) -> DataFrame:
    """Export the SKU snapshot with seller types as unquoted text and read it back."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    location = output_folder(spark, out_dir) / "sku_export"
    table = DatedTable(
        location,
        _SKU_EXPORT_SCHEMA,
        (CATEGORY_PARTITION_COLUMN,),
        PLAIN_TEXT_WITH_HEADER,
        date_column="end_date",
    )
    columns = [
        SKU,
        "sku_name",
        "sku_status_cd",
        "wt",
        "spu_id",
        CATEGORY,
        "dt",
        catalog.seller_type(),
    ]
    skus = (
        inputs.extract("skus").filter(F.col(CATEGORY) != "").select(*columns).distinct()
    )
    inputs.store(table, skus.withColumn(CATEGORY_PARTITION_COLUMN, F.col(CATEGORY)))
    return inputs.stored(table).drop("end_date", CATEGORY_PARTITION_COLUMN)


def extract_click_log(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return valid page views from the 91 days before the run date, with their session key and request date."""
    views = Warehouse(spark, data_dir).loads(
        "page_views", DateRange.before(run_date, CLICK_LOG_DAYS)
    )
    session_key = F.concat("session_id", "bs").alias("session_id")
    return browsing.filter_shopping_views(views).select(
        SKU,
        "user_log_acct",
        "request_dt",
        session_key,
        "pop_vender_id",
        *CATEGORY_LEVELS,
    )


def input_quality_report(
    spark: SparkSession, data_dir: str, sku_date: date = REPORT_DATE
) -> DataFrame:
    """Count, per load date, the order and page view rows that jobs would drop, double-count or receive late."""
    warehouse = Warehouse(spark, data_dir)
    snapshot = warehouse.snapshot("sku_snapshots", sku_date)

    def profile_table(table: str, time_column: str, is_anonymous: str) -> DataFrame:
        df = warehouse.table(table).withColumnRenamed("sku_id", SKU)
        quality = profiling.compute_load_quality(
            df, snapshot, time_column, F.expr(is_anonymous)
        )
        return quality.select(F.lit(table).alias("table_name"), "*")

    orders = profile_table(
        "order_lines", "sale_ord_tm", f"user_id IS NULL OR user_id = '{GUEST_USER_ID}'"
    )
    return orders.unionByName(
        profile_table(
            "page_views", "request_tm", "user_log_acct IS NULL OR session_id IS NULL"
        )
    )


def approx_sku_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view and valid order line counts per SKU, with approximate distinct viewer and buyer counts."""
    warehouse = Warehouse(spark, data_dir)
    views = warehouse.table("page_views").withColumnRenamed("sku_id", SKU)
    lines = warehouse.table("order_lines").filter("sale_ord_valid_flag = 1")
    view_reach = profiling.estimate_reach(views, F.col("user_log_acct")).toDF(
        SKU, "views", "viewers"
    )
    order_reach = profiling.estimate_reach(
        lines, F.nullif("user_id", F.lit(GUEST_USER_ID))
    ).toDF(SKU, "sold_lines", "buyers")
    return (
        view_reach.join(order_reach, SKU, "full")
        .fillna(0)
        .select(SKU, "views", "sold_lines", "viewers", "buyers")
    )
