"""Reports on categories, scopes, SKUs and brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SKU
from shelfshift.config import ITEM_TYPES, RUN_DATE, RunConfig, ScopeConfig
from shelfshift.operators import catalog
from shelfshift.operators.joins import with_group_totals
from shelfshift.sources.category_file import read_category_file
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.sources.warehouse import Warehouse


def scope_skus(inputs: CategoryInputs, config: ScopeConfig) -> DataFrame:
    """Return the SKUs in each scope defined by ``config``, with the scope columns and ``sku_type``."""
    skus = catalog.filter_skus_by_seller(inputs.extract("skus"), config.seller)
    if config.level == "lvl4":
        return skus.join(inputs.subclass_members(), [CATEGORY, SKU])
    return skus


def scopes(inputs: CategoryInputs, config: ScopeConfig) -> DataFrame:
    """Return one row per scope defined by ``config``, with the scope ID and its components."""
    members = (
        inputs.subclass_members() if config.level == "lvl4" else inputs.extract("skus")
    )
    return catalog.with_scope(
        members.select(*catalog.scope_columns(config)).distinct(), inputs.tree(), config
    )


def category_dimension(
    spark: SparkSession, data_dir: str, tree_file: str | None = None
) -> DataFrame:
    """Build the cleaned three-level category dimension from the warehouse or a tab-separated file."""
    if tree_file is None:
        return catalog.category_dimension(
            Warehouse(spark, data_dir).table("category_tree")
        )
    return catalog.category_dimension(read_category_file(spark, tree_file))


def scope_catalog(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig.before(RUN_DATE),
    seller: str = "all",
    level: str = "lvl3",
) -> DataFrame:
    """List a run's SKU and brand scopes with their IDs, parent categories and date range."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    sku_scopes, brand_scopes = (
        scopes(inputs, ScopeConfig(seller, level, item_type))
        for item_type in ITEM_TYPES
    )
    return sku_scopes.unionByName(brand_scopes).select(
        "scope_id",
        *catalog.SCOPE_PARTS,
        F.lit(run.period.start).alias("start_date"),
        F.lit(run.period.end).alias("end_date"),
    )


def sku_mean_list_price(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute each current SKU's mean list price over its full history."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    return catalog.compute_mean_list_prices(
        inputs.extract("skus"), inputs.warehouse.table("sku_snapshots")
    )


def sku_brand_map(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Map each of the retailer's SKUs to a single canonical brand ID."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    return catalog.resolve_first_brand(
        inputs.extract("attributes"), inputs.extract("brands")
    )


def level4_members(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return each SKU's subclass (its level-4 scope within the category) and that scope's SKU count."""
    members = catalog.subclass_members(
        CategoryInputs.of(spark, data_dir, run).extract("attributes")
    )
    with_sizes = with_group_totals(
        members, [CATEGORY, "subclass"], F.count("*").alias("scope_skus")
    )
    return with_sizes.select(CATEGORY, SKU, "subclass", "scope_skus")
