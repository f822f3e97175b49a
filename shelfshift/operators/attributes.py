"""Build a cleaned, imputed attribute matrix per category from the product attributes of all three sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import (
    BRAND,
    CATEGORY,
    MARKETPLACE_SITE,
    MISSING,
    OTHER,
    RIVAL_SITE,
    SELF_SITE,
)
from shelfshift.functions.text import clean_attribute_value
from shelfshift.operators.joins import skew_join, with_group_totals
from shelfshift.operators.ranking import rank_within
from shelfshift.scratch import materialize

PRODUCT_KEY = (CATEGORY, "sku_id")
ATTRIBUTE_KEY = (CATEGORY, "attr_name")
MATRIX_COLUMNS = (*PRODUCT_KEY, "web_id", "attr_name", "attr_value")


def harmonise_brands(attributes: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Map the rival's brand names to standard names, one row per match, and deduplicate the attribute rows."""
    df = attributes.filter("web_id IS NOT NULL AND attr_name IS NOT NULL").select(
        *MATRIX_COLUMNS
    )
    brand_lookup = brand_map.filter("brand_name IS NOT NULL").selectExpr(
        CATEGORY, "rival_brand_name AS attr_value", "brand_name"
    )
    is_rival_brand = (F.col("web_id") == RIVAL_SITE) & (F.col("attr_name") == BRAND)
    mapped = skew_join(
        df.filter(is_rival_brand),
        brand_lookup.distinct(),
        [CATEGORY, "attr_value"],
        "left",
    )
    renamed = mapped.withColumn(
        "attr_value", F.coalesce("brand_name", "attr_value")
    ).drop("brand_name")
    # Partition by product so that ``aggregate_product_attributes`` needs no additional shuffle.
    return (
        df.filter(~is_rival_brand)
        .unionByName(renamed)
        .repartition(*PRODUCT_KEY)
        .distinct()
    )


def aggregate_product_attributes(df: DataFrame) -> DataFrame:
    """Aggregate to one row per product, with its minimum ``web_id`` and a map of each attribute's maximum value."""
    values = df.groupBy("sku_id", *ATTRIBUTE_KEY).agg(
        F.min("web_id").alias("web_id"), F.max("attr_value").alias("attr_value")
    )
    return values.groupBy("sku_id", CATEGORY).agg(
        F.min("web_id").alias("web_id"),
        F.expr(
            "map_from_entries(collect_list(nvl2(attr_value, (attr_name, attr_value), null))) AS attributes"
        ),
    )


def get_attribute_names(df: DataFrame) -> DataFrame:
    """Collect each category's distinct ``attr_name`` values (its matrix columns) into a sorted ``names`` array."""
    names = df.select(*ATTRIBUTE_KEY).distinct()
    return names.groupBy(CATEGORY).agg(
        F.sort_array(F.collect_list("attr_name")).alias("names")
    )


def get_attribute_names_from_map(products: DataFrame) -> DataFrame:
    """Apply ``get_attribute_names`` to the keys of the ``attributes`` map column."""
    return get_attribute_names(
        products.withColumn("attr_name", F.explode(F.map_keys("attributes")))
    )


def filter_by_attribute_coverage(products: DataFrame) -> DataFrame:
    """Keep products with more than half of their category's attributes, and add the full list as ``names``."""
    with_names = skew_join(
        products,
        materialize(get_attribute_names_from_map(products), "names"),
        [CATEGORY],
    )
    return with_names.filter("2 * size(attributes) > size(names)")


def attribute_matrix(products: DataFrame, *product_cols: str) -> DataFrame:
    """Explode ``filter_by_attribute_coverage`` output to one row per product and attribute; missing values are null."""
    exploded = products.withColumn("attr_name", F.explode("names"))
    exploded = exploded.withColumn(
        "attr_value", F.try_element_at("attributes", F.col("attr_name"))
    )
    return exploded.select(*MATRIX_COLUMNS, *product_cols)


def profile_attributes(matrix: DataFrame) -> DataFrame:
    """Compute each attribute's null fraction, distinct count and mode, breaking ties by the smallest value."""
    counts = matrix.groupBy(*ATTRIBUTE_KEY, "attr_value").agg(
        F.count("*").alias("skus")
    )
    return counts.groupBy(*ATTRIBUTE_KEY).agg(
        F.sum("skus").alias("sku_count"),
        F.expr("sum(if(attr_value IS NULL, skus, 0)) / sum(skus) AS null_fraction"),
        F.count("attr_value").alias("distinct_values"),
        F.expr(
            "min_by(attr_value, (attr_value IS NULL, -skus, attr_value)) AS mode_value"
        ),
    )


def impute_attributes(
    matrix: DataFrame, profile: DataFrame, max_null_fraction: float = 0.25
) -> DataFrame:
    """Impute nulls in the matrix using the output of ``profile_attributes``, and clean all values.

    Null brands are set to ``MISSING``, never inferred. Other attributes are filled with their mode if
    their null fraction in the category is below ``max_null_fraction``, and with "other" otherwise.
    """
    fill_expr = (
        F.when(F.col("attr_name") == BRAND, MISSING)
        .when(F.col("null_fraction") < max_null_fraction, F.col("mode_value"))
        .otherwise(OTHER)
    )
    fill_values = materialize(
        profile.select(*ATTRIBUTE_KEY, fill_expr.alias("filler")), "fillers"
    )
    columns = {
        "attr_value": clean_attribute_value(F.coalesce("attr_value", "filler")),
        "was_missing": F.isnull("attr_value"),
    }
    return (
        skew_join(matrix, fill_values, ATTRIBUTE_KEY)
        .withColumns(columns)
        .select(*matrix.columns, "was_missing")
    )


def with_value_codes(matrix: DataFrame) -> DataFrame:
    """Add ``attr_code``, a zero-based ordinal encoding of the sorted values per category and attribute."""
    join_keys = [*ATTRIBUTE_KEY, "attr_value"]
    ranked = rank_within(
        matrix.select(*join_keys).distinct(),
        ATTRIBUTE_KEY,
        "attr_value",
        ascending=True,
    )
    return skew_join(
        matrix, ranked.selectExpr(*join_keys, "rank - 1 AS attr_code"), join_keys
    )


def collapse_rare_brands(matrix: DataFrame, min_skus: int) -> DataFrame:
    """Return each product's brand and ``model_brand``, which is "other" for brands below ``min_skus`` in a category."""
    brands = matrix.filter(F.col("attr_name") == BRAND).selectExpr(
        *PRODUCT_KEY, "attr_value AS brand"
    )
    with_counts = with_group_totals(
        brands, [CATEGORY, "brand"], F.count("*").alias("brand_skus")
    )
    model_brand = F.when(F.col("brand_skus") < min_skus, OTHER).otherwise(
        F.col("brand")
    )
    return with_counts.select(
        *PRODUCT_KEY, "brand", "brand_skus", model_brand.alias("model_brand")
    )


def summarise_brands_by_site(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each brand's product count and mean price for the retailer and the rival."""
    brand = F.try_element_at("attributes", F.lit(BRAND)).alias("brand")
    branded = products.select(*PRODUCT_KEY, "web_id", brand).filter("brand IS NOT NULL")
    site, price = F.col("web_id"), F.col("mean_price")
    by_brand = branded.join(prices, list(PRODUCT_KEY), "left").groupBy(
        CATEGORY, "brand"
    )
    return by_brand.agg(
        F.count_if(site == SELF_SITE).alias("self_skus"),
        F.count_if(site == MARKETPLACE_SITE).alias("pop_skus"),
        F.count_if(site == RIVAL_SITE).alias("rival_skus"),
        F.avg(F.when(site.isin(SELF_SITE, MARKETPLACE_SITE), price)).alias("own_price"),
        F.avg(F.when(site == RIVAL_SITE, price)).alias("rival_price"),
    ).withColumn("rival_only", F.expr("rival_skus > 0 AND self_skus + pop_skus = 0"))
