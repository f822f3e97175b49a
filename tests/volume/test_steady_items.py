"""Test that daily and weekly sales aggregations reuse the SKU join's partitioning."""

from datetime import date

import pytest

from shelfshift.config import DateRange, SwitchingOptions
from shelfshift.plans import order_switching
from shelfshift.scratch import materialize
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows


@pytest.fixture
def analysis(spark, monkeypatch):
    """Build an analysis of 50 SKUs that sell daily for 70 days, with the last SKU selling twice a day."""
    skus = spark.range(50).selectExpr(
        "'a' AS item_third_cate_cd", "id AS item_sku_id", "id AS item_id"
    )
    sales = spark.range(51 * 70).selectExpr(
        "'a' AS item_third_cate_cd",
        "least(id div 70, 49) AS item_sku_id",
        "date'2017-01-02' + int(id % 70) AS sale_day",
        "1D AS sale_qtty",
        "2D AS before_prefr_amount",
    )
    monkeypatch.setattr(
        order_switching.OrderSwitching, "_sales", materialize(sales, "sales")
    )
    monkeypatch.setattr(
        order_switching.OrderSwitching, "_scope_items", materialize(skus, "skus")
    )
    inputs = CategoryInputs(
        Warehouse(spark, "unused"), DateRange(date(2017, 1, 2), date(2017, 3, 12))
    )
    return order_switching.OrderSwitching(
        inputs, options=SwitchingOptions(min_sales=0, min_weeks=1)
    )


def test_steady_items_are_computed_in_one_shuffle(analysis, shuffled_rows, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert shuffled_rows(lambda: analysis._steady_items) < 1.3 * analysis._sales.count()


def test_sku_skew_handling_preserves_sales_totals(analysis, monkeypatch):
    monkeypatch.setattr(order_switching, "ROWS_PER_GROUP", 100)
    expected = [(sku, 280.0 if sku == 49 else 140.0) for sku in range(50)]
    assert_same_rows(analysis._steady_items.select("item_id", "sale_amount"), expected)


@pytest.fixture
def long_tail(spark, monkeypatch):
    """Build an analysis of 40,000 SKUs, each purchased by a single customer on two days."""
    skus = spark.range(0, 40_000, 1, 1).selectExpr(
        "'a' AS item_third_cate_cd", "id AS item_sku_id", "id AS item_id"
    )
    sales = spark.range(0, 80_000, 1, 1).selectExpr(
        "'a' AS item_third_cate_cd",
        "id div 2 AS item_sku_id",
        "'u' || id div 2 AS user_id",
        "id AS parent_sale_ord_id",
        "date'2017-01-02' + int(id % 2) AS sale_day",
        "1D AS sale_qtty",
        "2D AS before_prefr_amount",
    )
    monkeypatch.setattr(
        order_switching.OrderSwitching, "_sales", materialize(sales, "sales")
    )
    monkeypatch.setattr(
        order_switching.OrderSwitching, "_scope_items", materialize(skus, "skus")
    )
    inputs = CategoryInputs(
        Warehouse(spark, "unused"), DateRange(date(2017, 1, 2), date(2017, 3, 12))
    )
    analysis = order_switching.OrderSwitching(
        inputs, options=SwitchingOptions(min_sales=0, min_weeks=1)
    )
    assert analysis._quantities.count() == 40_000
    return analysis


def test_high_cardinality_keys_have_bounded_shuffle_overhead(
    long_tail, shuffled_rows, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert shuffled_rows(lambda: long_tail._steady_items) < 1.3 * 80_000
    assert shuffled_rows(lambda: long_tail.basket_lines) < 1.3 * 80_000
    sequence_counts = long_tail.basket_lines.groupBy("is_steady", "seq").count()
    assert_same_rows(sequence_counts, [(True, 1, 40_000), (True, 2, 40_000)])
