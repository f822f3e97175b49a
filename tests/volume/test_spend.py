"""Test that reports aggregate within the SKU join's partitions and detect skew without counting every group."""

import pytest

from shelfshift.config import RunConfig
from shelfshift.operators.joins import split_by_group_size
from shelfshift.plans import halo
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.made_up import create_df


@pytest.fixture
def analysis_of(spark, monkeypatch):
    """Return a factory that builds a halo analysis from lines with a user ID, SKU ID below 7, order ID and amount."""

    def build_analysis(orders):
        lines = orders.selectExpr(
            "*",
            "sale_ord_id AS parent_sale_ord_id",
            "timestamp_ntz'2017-01-01' AS sale_ord_tm",
            "1D AS sale_qtty",
            "1 AS sale_ord_valid_flag",
            "'' AS pop_vender_id",
            "date'2017-01-01' AS dt",
        )
        skus = spark.range(14).selectExpr(
            "id % 7 AS item_sku_id",
            "'c' AS item_first_cate_cd",
            "'s' AS item_second_cate_cd",
            "string(id % 7 % 2) AS item_third_cate_cd",
            "date'2017-04-18' AS dt",
        )
        monkeypatch.setattr(
            Warehouse,
            "table",
            lambda _, name: {"order_lines": lines, "sku_snapshots": skus}[name],
        )
        return halo.LoyalHalo(CategoryInputs.of(spark, "unused", RunConfig()))

    return build_analysis


def test_only_aggregates_are_shuffled_after_sku_join(
    spark, analysis_of, shuffled_rows, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    columns = (
        "'u' || id % 40 AS user_id",
        "id % 7 AS item_sku_id",
        "id AS sale_ord_id",
        "1D AS after_prefr_amount",
    )
    analysis = analysis_of(spark.range(10_000).selectExpr(*columns))
    assert shuffled_rows(lambda: analysis.spend) < 1.2 * 10_000
    assert sum(row.sku_cents for row in analysis.spend.collect()) == 100 * 10_000


@pytest.mark.parametrize("rows_per_group", [1, 3, 4, 100])
def test_spend_is_independent_of_skew_threshold(
    spark, analysis_of, monkeypatch, rows_per_group
):
    monkeypatch.setattr(halo, "ROWS_PER_GROUP", rows_per_group)
    # The corrupted variant of user ID 'sam' is synthetic. Orders 1, 4 and 6 each have two versions.
    lines = [
        ("sam", 0, 1, 5.0),
        ("\0am", 0, 1, 2.0),
        ("\0am", 1, 2, 3.0),
        ("sam", 2, 3, 4.0),
    ]
    lines += [
        ("bo", 0, 4, 7.0),
        ("bo", 0, 4, None),
        ("bo", 1, 5, 1.0),
        ("cy", 0, 7, 6.0),
    ]
    lines += [("cy", 3, 6, 9.0), ("cy", 3, 6, 8.0)]
    orders = create_df(
        spark,
        "user_id string, item_sku_id bigint, sale_ord_id bigint, after_prefr_amount double",
        lines,
    )
    spend = analysis_of(orders).spend.select(
        "user_id", "item_sku_id", "sku_cents", "category_cents", "total_cents"
    )
    expected = [
        ("sam", 0, 200, 600, 900),
        ("sam", 1, 300, 300, 900),
        ("sam", 2, 400, 600, 900),
    ]
    expected += [("bo", 0, 700, 700, 800), ("bo", 1, 100, 100, 800)]
    expected += [("cy", 0, 600, 600, 1400), ("cy", 3, 800, 800, 1400)]
    assert_same_rows(spend, expected)


def test_screening_detects_only_large_groups_with_bounded_shuffle_volume(
    spark, shuffled_rows
):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "CASE WHEN id >= 302 THEN id WHEN id >= 101 THEN id % 2 END AS g"
    )
    splits = []
    assert (
        shuffled_rows(
            lambda: splits.extend(split_by_group_size(df, ["g"], 100, screened=True))
        )
        < 10_000
    )
    assert_same_rows(splits[1].groupBy("g").count(), [(None, 101), (1, 101)])
    assert splits[0].count() == 100_000 - 202
