"""Test that selecting the latest candidate attributes requires only one shuffle."""

from shelfshift.codes import CATEGORY
from shelfshift.operators.candidates import get_latest_attributes


def test_attribute_rows_are_shuffled_once(spark, shuffled_rows):
    attr_exprs = [
        "string(id div 500) AS attr_name",
        "'v' AS attr_value",
        "id AS row_seq",
    ]
    df = spark.range(2000).selectExpr(
        f"string(id % 2) AS {CATEGORY}", "id % 500 AS sku_id", *attr_exprs
    )
    assert shuffled_rows(get_latest_attributes(df).collect) == 2000
