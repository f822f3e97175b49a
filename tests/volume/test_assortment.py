"""Test that utility is computed without shuffling candidate rows."""

from shelfshift.codes import CATEGORY
from shelfshift.operators import assortment
from shelfshift.operators.candidates import SWITCHING_COLUMNS
from shelfshift.scratch import materialize


def test_category_mean_join_does_not_shuffle_candidates(spark, shuffled_rows):
    metrics = [
        *SWITCHING_COLUMNS,
        "total_net_sales",
        "order_net_sales",
        "profit_rate",
        "halo_factor",
    ]
    df = spark.range(5000).selectExpr(
        f"string(id % 3) AS {CATEGORY}", *(f"id / 5000 AS {name}" for name in metrics)
    )
    candidates = materialize(df, "candidates")
    assert (
        shuffled_rows(
            lambda: assortment.with_utility(
                assortment.impute_missing_metrics(candidates), 0
            ).collect()
        )
        < 500
    )
