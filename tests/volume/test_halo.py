"""Test shuffle volume and customer skew handling in the halo analysis."""

import gzip

import pytest

from shelfshift.config import RunConfig
from shelfshift.definitions import definition
from shelfshift.operators import customers
from shelfshift.operators.halo import compute_loss_weights
from shelfshift.plans import halo
from shelfshift.scratch import materialize
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.sources.warehouse import Warehouse
from shelfshift.storage import Location
from tests.comparison import assert_matches_sql
from tests.made_up import create_df


def test_line_export_and_aggregation_have_bounded_shuffle_volume(
    spark, small, tmp_path, shuffled_rows
):
    analysis = halo.LoyalHalo(
        CategoryInputs.of(spark, small, RunConfig()), out=Location(spark, str(tmp_path))
    )
    assert shuffled_rows(lambda: analysis.spend) < 3 * analysis.lines().count()


def test_customer_skew_handling_preserves_spend(spark, hostile, monkeypatch):
    monkeypatch.setattr(halo, "ROWS_PER_GROUP", 10)
    assert (
        assert_matches_sql(
            halo.user_spend_ranking(spark, hostile),
            hostile,
            definition("user_spend_ranking"),
        )
        > 0
    )


def test_export_is_gzipped_tsv_with_ten_fields(spark, tiny, tmp_path):
    exported = halo.halo_order_export(spark, tiny, out_dir=str(tmp_path))
    lines = [
        line
        for file in tmp_path.rglob("part-*")
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert len(lines) == exported.count() and {line.count(b"\t") for line in lines} == {
        9
    }


def test_classification_does_not_shuffle_spend_rows(spark, shuffled_rows, monkeypatch):
    lines = spark.range(20_000).selectExpr(
        "'c' AS cover",
        "'u' || id % 40 AS user_id",
        "id AS parent_sale_ord_id",
        "id AS item_sku_id",
        "id AS sale_ord_id",
        "date'2017-01-01' AS sale_day",
        "1D AS sale_qtty",
        "id % 97D AS after_prefr_amount",
        "'c' AS item_first_cate_cd",
        "'s' AS item_second_cate_cd",
        "string(id % 3) AS item_third_cate_cd",
    )
    monkeypatch.setattr(halo.LoyalHalo, "lines", lambda _: lines)
    analysis = halo.LoyalHalo(
        CategoryInputs.of(spark, "unused", RunConfig()), out=Location(spark, "unused")
    )
    row_count = analysis.spend.count()
    assert shuffled_rows(lambda: analysis.classed_spend.collect()) < row_count / 10
    assert {row.user_class for row in analysis.classed_spend.collect()} == {
        "focus",
        "primary",
        "other",
    }


def test_primary_flag_matches_ranking_with_ties_and_negative_spend(spark):
    spend_by_user = {
        "a": 40,
        "b": 20,
        "c": 20,
        "d": 20,
        "e": 0,
        "f": -15,
        "g": -15,
        "h": -30,
    }
    rows = [(user, "x", cents) for user, cents in spend_by_user.items()] + [
        ("a", "y", -5)
    ]
    totals = create_df(spark, "user_id string, cover string, total_cents bigint", rows)
    flagged = customers.with_primary_flag(
        totals, customers.rank_customers_by_spend(totals, 0.8)
    ).collect()
    assert len(flagged) == len(rows) and sorted(
        row.user_id for row in flagged if row.is_primary
    ) == list("abcgh")


def test_report_joins_lines_to_skus_once(spark, shuffled_rows, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = spark.range(10_000).selectExpr(
        "'u' || id % 40 AS user_id",
        "id AS parent_sale_ord_id",
        "id % 7 AS item_sku_id",
        "id AS sale_ord_id",
        "timestamp_ntz'2017-01-01' AS sale_ord_tm",
        "1D AS sale_qtty",
        "1D AS after_prefr_amount",
        "1 AS sale_ord_valid_flag",
        "'' AS pop_vender_id",
        "date'2017-01-01' AS dt",
    )
    skus = spark.range(7).selectExpr(
        "id AS item_sku_id",
        "'c' AS item_first_cate_cd",
        "'s' AS item_second_cate_cd",
        "'t' AS item_third_cate_cd",
        "date'2017-04-18' AS dt",
    )
    monkeypatch.setattr(
        Warehouse,
        "table",
        lambda _, name: {"order_lines": lines, "sku_snapshots": skus}[name],
    )
    analysis = halo.LoyalHalo(CategoryInputs.of(spark, "unused", RunConfig()))
    assert shuffled_rows(lambda: analysis.spend) < 2.5 * 10_000
    assert sum(row.sku_cents for row in analysis.spend.collect()) == 100 * 10_000


@pytest.fixture
def summed(spark, monkeypatch):
    """Return an analysis with precomputed spend for 200 customers x 100 SKUs, and one SKU's self-switching rate."""
    lines = spark.range(0, 20_000, 1, 1).selectExpr(
        "'c' AS cover",
        "'u' || id div 100 AS user_id",
        "id AS parent_sale_ord_id",
        "id % 100 AS item_sku_id",
        "id AS sale_ord_id",
        "date'2017-01-01' AS sale_day",
        "1D AS sale_qtty",
        "id * id % 997D AS after_prefr_amount",
        "'c' AS item_first_cate_cd",
        "'s' AS item_second_cate_cd",
        "string(id % 2) AS item_third_cate_cd",
    )
    monkeypatch.setattr(halo.LoyalHalo, "lines", lambda _: materialize(lines, "lines"))
    analysis = halo.LoyalHalo(
        CategoryInputs.of(spark, "unused", RunConfig()), out=Location(spark, "unused")
    )
    assert analysis.spend.count() == 20_000
    self_switching = create_df(
        spark,
        "item_third_cate_cd string, item_sku_id bigint, selfswitching double",
        [("0", 0, 0.5)],
    )
    return analysis, self_switching


def test_expected_loss_shuffles_only_focus_customers(summed, shuffled_rows):
    analysis, self_switching = summed
    assert (
        shuffled_rows(lambda: analysis.expected_loss(self_switching).collect()) < 10_000
    )


def test_loss_weights_shuffle_only_aggregates(summed, shuffled_rows):
    analysis, self_switching = summed
    weights = []
    assert (
        shuffled_rows(
            lambda: weights.extend(
                compute_loss_weights(analysis.class_sales, self_switching).collect()
            )
        )
        < 5000
    )
    assert {(row.item_third_cate_cd, row.self_switch_prob) for row in weights} == {
        ("0", 0.25),
        ("1", None),
    }
