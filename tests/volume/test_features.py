"""Test that feature preparation for the profit model shuffles product attributes only once."""

from shelfshift.codes import CATEGORY
from shelfshift.operators import attributes
from shelfshift.scratch import materialize
from tests.made_up import create_df


def test_imputation_pipeline_shuffles_attribute_rows_once(spark, shuffled_rows):
    attr_exprs = ["string(id div 2000) AS attr_name", "string(id % 3) AS attr_value"]
    df = spark.range(8000).selectExpr(
        f"'c' AS {CATEGORY}", "id % 2000 AS sku_id", "0 AS web_id", *attr_exprs
    )
    brand_map = create_df(
        spark,
        f"{CATEGORY} string, rival_brand_name string, brand_name string",
        [("c", "a", "A")],
    )

    def impute():
        products = materialize(
            attributes.aggregate_product_attributes(
                attributes.harmonise_brands(df, brand_map)
            ),
            "products",
        )
        matrix = attributes.attribute_matrix(
            attributes.filter_by_attribute_coverage(products)
        )
        assert (
            len(
                attributes.impute_attributes(
                    matrix, attributes.profile_attributes(matrix)
                ).collect()
            )
            == 8000
        )

    assert shuffled_rows(impute) < 9000
