"""Product attribute and price features from all three sites, used by the profit models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SKU
from shelfshift.concurrency import run_concurrently
from shelfshift.config import RunConfig
from shelfshift.operators import attributes, pivot, prices
from shelfshift.operators.attributes import PRODUCT_KEY
from shelfshift.scratch import materialize, output_folder
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.sources.tables import DatedTable
from shelfshift.sources.wide_text import format_wide_text, wide_text_table
from shelfshift.storage import Location


def matrix_table(out: Location) -> DatedTable:
    """Return the wide matrix table. All categories share a schema; ``pivot.pivot_attributes`` expands one into columns."""
    schema = (
        "sku_id bigint, web_id int, attr_names array<string>, attr_values array<string>"
    )
    return DatedTable(out / "attribute_matrix", schema, by=(CATEGORY,))


def _load_harmonised_attributes(inputs: CategoryInputs) -> DataFrame:
    return attributes.harmonise_brands(
        inputs.extract("attributes"), inputs.extract("brand_map")
    )


def _load_described_products(inputs: CategoryInputs) -> DataFrame:
    products = materialize(
        attributes.aggregate_product_attributes(_load_harmonised_attributes(inputs)),
        "products",
        compact=True,
    )
    return attributes.filter_by_attribute_coverage(products)


def _profile_attributes(products: DataFrame) -> DataFrame:
    return attributes.profile_attributes(attributes.attribute_matrix(products))


def _build_wide_matrix(products: DataFrame) -> DataFrame:
    return pivot.attributes_to_arrays(
        products.select(*PRODUCT_KEY, "web_id", "attributes", "names")
    )


def _load_mean_prices(inputs: CategoryInputs) -> DataFrame:
    return prices.compute_mean_prices(
        inputs.extract("orders"), inputs.current_candidates()
    )


def priced_cells(inputs: CategoryInputs) -> DataFrame:
    """Return one row per priced product and attribute, with its imputed, cleaned value and ``mean_price``."""
    products = _load_described_products(inputs)
    matrix = attributes.attribute_matrix(
        products.join(_load_mean_prices(inputs), list(PRODUCT_KEY)), "mean_price"
    )
    return materialize(
        attributes.impute_attributes(matrix, _profile_attributes(products)).drop(
            "was_missing"
        ),
        "priced-cells",
        compact=True,
    )


def harmonised_attributes(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the attributes of all three sites, with competitor brand spellings mapped to standard names."""
    return _load_harmonised_attributes(CategoryInputs.of(spark, data_dir, run))


def attribute_matrix(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    out_dir: str | None = None,
) -> DataFrame:
    """Write the SKU-by-attribute matrix in wide format and return it in long format, excluding low-coverage SKUs."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    products = _load_described_products(inputs)
    out = output_folder(spark, out_dir)
    attribute_names = products.select(CATEGORY, "names").distinct()
    skus = products.select(CATEGORY, F.col("sku_id").alias(SKU), "web_id", "attributes")
    writes = [
        partial(inputs.store, matrix_table(out), _build_wide_matrix(products)),
        partial(
            inputs.store,
            wide_text_table(out / "reports" / "attribute_matrix"),
            format_wide_text(skus, attribute_names),
        ),
    ]
    run_concurrently(spark, writes)
    return attributes.attribute_matrix(products)


def attribute_matrix_wide(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the attribute matrix with one row per SKU and ``attr_values`` aligned to its category's ``attr_names``.

    For a single category, the attributes are pivoted into separate columns.
    """
    inputs = CategoryInputs.of(spark, data_dir, run)
    wide_matrix = _build_wide_matrix(_load_described_products(inputs))
    categories = inputs.result_categories or ()
    return (
        pivot.pivot_attributes(wide_matrix, *categories)
        if len(categories) == 1
        else wide_matrix
    )


def attribute_profile(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the missing-value frequency and mode of each attribute per category."""
    return _profile_attributes(
        _load_described_products(CategoryInputs.of(spark, data_dir, run))
    )


def imputed_attributes(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the cleaned attribute matrix with missing values imputed."""
    products = _load_described_products(CategoryInputs.of(spark, data_dir, run))
    return attributes.impute_attributes(
        attributes.attribute_matrix(products), _profile_attributes(products)
    )


def sku_mean_price(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return one integer price per SKU: its mean selling price, falling back to the competitor's price."""
    return _load_mean_prices(CategoryInputs.of(spark, data_dir, run))


def profit_features(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Encode attributes as category codes and prices as z-scores, consistently across all three sites."""
    priced_attributes = priced_cells(CategoryInputs.of(spark, data_dir, run))
    features = attributes.with_value_codes(priced_attributes).join(
        prices.compute_price_z_scores(priced_attributes).drop("web_id"),
        list(PRODUCT_KEY),
    )
    return features.select(*PRODUCT_KEY, "web_id", "attr_name", "attr_code", "price_z")


def rare_brand_collapse(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig(), min_skus: int = 3
) -> DataFrame:
    """Collapse brands with fewer than ``min_skus`` priced SKUs in a category into one catch-all brand."""
    return attributes.collapse_rare_brands(
        priced_cells(CategoryInputs.of(spark, data_dir, run)), min_skus
    )


def cross_site_brand_gaps(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Summarise each brand's assortment and price by site, flagging competitor-only brands."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    return attributes.summarise_brands_by_site(
        _load_described_products(inputs), _load_mean_prices(inputs)
    )
