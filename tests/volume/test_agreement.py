"""Test that comparing two switching models requires only one shuffle."""

from shelfshift.codes import CATEGORY
from shelfshift.operators.substitutes import compute_model_agreement


def test_each_pair_is_shuffled_once(spark, shuffled_rows):
    pair_exprs = [
        "id div 10 AS src_item_id",
        "id AS dst_item_id",
        "0.1D AS switching_prob",
    ]
    pairs = spark.range(1000).selectExpr(
        f"string(id div 500) AS {CATEGORY}", *pair_exprs
    )
    assert (
        shuffled_rows(
            compute_model_agreement(pairs, pairs.filter("dst_item_id % 2 = 0")).collect
        )
        == 1500
    )
