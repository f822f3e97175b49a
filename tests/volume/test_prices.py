"""Test that selling prices require one shuffle of the order lines and are unaffected by SKU skew handling."""

import pytest

from shelfshift.operators import prices
from shelfshift.scratch import materialize
from tests.comparison import assert_same_rows


@pytest.fixture
def orders(spark):
    """Create four order lines for each of 1,000 SKUs, plus 100 lines for one high-volume SKU."""
    lines = spark.range(0, 4100, 1, 1).selectExpr(
        "'a' AS item_third_cate_cd",
        "least(id div 4, 1000) AS item_sku_id",
        "id AS sale_ord_id",
        "id AS parent_sale_ord_id",
        "'u' AS user_id",
        "timestamp_ntz'2017-01-01' AS sale_ord_tm",
        "2D AS sale_qtty",
        "10D + 4 * (id % 2) AS before_prefr_amount",
        "9D AS after_prefr_amount",
    )
    return materialize(lines, "orders")


def test_selling_prices_are_computed_in_one_shuffle(orders, shuffled_rows, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        shuffled_rows(lambda: prices.compute_selling_prices(orders).collect())
        < 1.4 * orders.count()
    )


def test_sku_skew_handling_preserves_prices(orders, monkeypatch):
    monkeypatch.setattr(prices, "ROWS_PER_GROUP", 10)
    orders_with_duplicates = orders.union(orders.filter("before_prefr_amount = 10"))
    assert_same_rows(
        prices.compute_selling_prices(orders_with_duplicates),
        [("a", sku, 6) for sku in range(1001)],
    )
