"""Transformations for categories, SKUs, brands and analysis scopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import (
    BRAND,
    CATEGORY,
    CATEGORY_LEVELS,
    FIRST_CATEGORY,
    MERGED_CATEGORY,
    RIVAL_SITE,
    SECOND_CATEGORY,
    SKU,
    SUBCLASS,
)
from shelfshift.config import ScopeConfig
from shelfshift.operators.dedupe import keep_first, keep_last
from shelfshift.operators.joins import skew_join

# Columns concatenated, in this order, to form a scope ID.
SCOPE_PARTS = (*CATEGORY_LEVELS, "self_pop", "scope_type", "scope_desc", "item_type")

# Default parent codes and name for categories missing from the tree.
_UNKNOWN_CATEGORY = {
    FIRST_CATEGORY: "0",
    SECOND_CATEGORY: "0",
    "item_third_cate_name": "None",
}

_NULL_TEXT = "NULL"


def _get_latest_tree_rows(tree: DataFrame) -> DataFrame:
    name_cols = [name for name in tree.columns if name.endswith("_name")]
    columns = {name: F.trim(name) for name in name_cols} | {
        c: F.col(c) for c in (FIRST_CATEGORY, SECOND_CATEGORY)
    }
    cleaned = tree.withColumns(
        {name: F.nullif(column, F.lit(_NULL_TEXT)) for name, column in columns.items()}
    )
    return keep_last(cleaned, [CATEGORY], ["line_no"]).drop("line_no")


def category_dimension(tree: DataFrame) -> DataFrame:
    """Return the category file's last row per level-3 code, with names trimmed and "NULL" converted to null."""
    return _get_latest_tree_rows(tree).filter(F.col(CATEGORY) != _NULL_TEXT)


def with_category_hierarchy(df: DataFrame, tree: DataFrame) -> DataFrame:
    """Add the parent codes and name of each row's category, using defaults for values missing from the tree."""
    hierarchy = _get_latest_tree_rows(tree).select(CATEGORY, *_UNKNOWN_CATEGORY)
    return skew_join(df, hierarchy, [CATEGORY], "left").fillna(_UNKNOWN_CATEGORY)


def merged_code(categories: Sequence[str]) -> str:
    return "-".join(categories)


def merge_categories(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Replace the given category codes with a single merged code."""
    merged = F.when(F.col(CATEGORY).isin(*categories), merged_code(categories))
    return df.withColumn(CATEGORY, merged.otherwise(F.col(CATEGORY)))


def explode_group_members(groups: DataFrame) -> DataFrame:
    """Explode ``members`` to one row per category, with its group code ``merged_cate_cd`` and position ``at``."""
    group_code = F.array_join("members", "-").alias(MERGED_CATEGORY)
    return groups.select(
        group_code, F.posexplode("members").alias("at", CATEGORY)
    ).distinct()


def create_group_members(
    spark: SparkSession, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Apply ``explode_group_members`` to literal lists of category codes."""
    return explode_group_members(
        spark.range(1).select(F.explode(F.lit([*map(list, groups)])).alias("members"))
    )


def map_categories_to_groups(df: DataFrame, members: DataFrame) -> DataFrame:
    """Replace each row's category with its group code, emitting one row per matching group."""
    joined = skew_join(df, members.select(CATEGORY, MERGED_CATEGORY), [CATEGORY])
    return joined.withColumn(CATEGORY, F.col(MERGED_CATEGORY)).select(*df.columns)


def build_merged_tree(tree: DataFrame, members: DataFrame) -> DataFrame:
    """Build a category tree with one row per group, concatenating member codes and names with '-'."""
    sorted_members = F.sort_array(F.collect_list(F.struct("at", *_UNKNOWN_CATEGORY)))
    concat_exprs = [
        F.array_join(sorted_members[name], "-").alias(name)
        for name in _UNKNOWN_CATEGORY
    ]
    by_group = with_category_hierarchy(members, tree).groupBy(
        F.col(MERGED_CATEGORY).alias(CATEGORY)
    )
    return by_group.agg(F.lit(1).alias("line_no"), *concat_exprs)


def with_tree_parents(df: DataFrame, tree: DataFrame) -> DataFrame:
    """Overwrite each row's level-1 and level-2 codes with its category's parents from the tree."""
    return with_category_hierarchy(
        df.drop(FIRST_CATEGORY, SECOND_CATEGORY), tree
    ).select(*df.columns)


def scope_columns(config: ScopeConfig) -> list[str]:
    """Return the columns that identify a scope at the configured level."""
    return [CATEGORY, "subclass"] if config.level == "lvl4" else [CATEGORY]


def with_scope(df: DataFrame, tree: DataFrame, config: ScopeConfig) -> DataFrame:
    """Add ``scope_id`` and its seven component columns. ``df`` must contain ``scope_columns(config)``."""
    enriched = with_category_hierarchy(df, tree).withColumns(
        {
            "self_pop": F.lit(config.seller),
            "scope_type": F.lit(config.level),
            "scope_desc": F.col(
                "subclass" if config.level == "lvl4" else "item_third_cate_name"
            ),
            "item_type": F.lit(config.item_type),
        }
    )
    return enriched.withColumn("scope_id", F.concat_ws("_", *SCOPE_PARTS)).drop(
        "item_third_cate_name"
    )


def seller_type() -> Column:
    """Map type code 10 to 'self', 1 to 9 to 'pop' (marketplace), and anything else to 'other'."""
    code = F.col("type_code")
    return (
        F.when(code == 10, "self")
        .when(code.between(1, 9), "pop")
        .otherwise("other")
        .alias("sku_type")
    )


def filter_skus_by_seller(snapshot: DataFrame, seller: str) -> DataFrame:
    """Return distinct category, SKU and ``sku_type`` rows for ``seller``: 'self', 'pop' or 'all' (both)."""
    seller_types = ["self", "pop"] if seller == "all" else [seller]
    return (
        snapshot.select(CATEGORY, SKU, seller_type())
        .filter(F.col("sku_type").isin(seller_types))
        .distinct()
    )


def get_sku_categories(snapshot: DataFrame) -> DataFrame:
    """Return the snapshot's distinct SKU and category pairs, excluding null categories."""
    return snapshot.filter(F.col(CATEGORY).isNotNull()).select(SKU, CATEGORY).distinct()


def compute_mean_list_prices(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the mean list price of each SKU in the snapshot from its deduplicated daily price history."""
    daily_prices = history.select(SKU, "dt", "list_price").distinct()
    mean_prices = daily_prices.groupBy(SKU).agg(F.avg("list_price").alias("price"))
    return (
        snapshot.select(SKU, *CATEGORY_LEVELS).distinct().join(mean_prices, SKU, "left")
    )


def subclass_members(attributes: DataFrame) -> DataFrame:
    """Return the latest non-empty ``subclass`` per SKU and category."""
    subclasses = attributes.filter(
        (F.col("attr_name") == SUBCLASS) & (F.col("attr_value") != "")
    )
    by_sku = subclasses.groupBy(F.col("sku_id").alias(SKU), CATEGORY)
    return by_sku.agg(F.max_by("attr_value", "row_seq").alias("subclass"))


def _get_retailer_brand_names(attributes: DataFrame) -> DataFrame:
    brand_rows = attributes.filter(
        (F.col("attr_name") == BRAND) & (F.col("web_id") < RIVAL_SITE)
    )
    return brand_rows.select(
        F.col("sku_id").alias(SKU),
        CATEGORY,
        F.col("attr_value").alias("item_name"),
        "row_seq",
    )


def _select_brand_lookup(brands: DataFrame) -> DataFrame:
    return brands.selectExpr(
        "brand_name AS item_name", "brand_id AS item_id", "row_seq"
    )


def resolve_first_brand(attributes: DataFrame, brands: DataFrame) -> DataFrame:
    """Resolve each SKU to one standard brand, using the first lookup entry for its first brand name."""
    sku_brands = keep_first(
        _get_retailer_brand_names(attributes), [SKU, CATEGORY], ["row_seq"]
    )
    lookup = keep_first(
        _select_brand_lookup(brands), ["item_name"], ["row_seq"]
    ).filter("item_id IS NOT NULL")
    return skew_join(sku_brands, lookup.drop("row_seq"), ["item_name"]).select(
        CATEGORY, SKU, "item_id", "item_name"
    )


def resolve_all_brands(attributes: DataFrame, brands: DataFrame) -> DataFrame:
    """Resolve each SKU's brand names to all matching standard brands, returning one row per SKU and brand."""
    sku_brands = _get_retailer_brand_names(attributes).drop("row_seq").distinct()
    lookup = (
        _select_brand_lookup(brands)
        .filter("item_id IS NOT NULL")
        .drop("row_seq")
        .distinct()
    )
    matched = skew_join(sku_brands, lookup, ["item_name"])
    return matched.groupBy(CATEGORY, SKU, "item_id").agg(
        F.min("item_name").alias("item_name")
    )
