"""Tests for jobs run with non-default categories, sellers, dates and thresholds."""

from datetime import date

import pytest

from shelfshift.codes import CATEGORY, SKU
from shelfshift.config import ModelOptions, RunConfig, ScopeConfig, SwitchingOptions
from shelfshift.plans import (
    halo,
    incremental,
    log_switching,
    monthly,
    order_switching,
    selection,
    shops,
)
from shelfshift.plans.scope_results import LOG_MODEL, scope_files
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.sources.warehouse import Warehouse
from shelfshift.storage import Location
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.made_up import copy_warehouse

END_DATE = RunConfig().end_date


def largest_category(data_dir, definition_name):
    return fetch_sql_rows(
        data_dir,
        definition_name,
        f"SELECT {CATEGORY} FROM result GROUP BY 1 ORDER BY count(*) DESC, 1",
    )[0][0]


def test_log_switching_filters_by_seller_and_category(spark, tiny, tmp_path):
    first_party_dir = copy_warehouse(
        tiny,
        tmp_path / "in",
        {"sku_snapshots": "FROM sku_snapshots WHERE type_code = 10"},
    )
    category = largest_category(first_party_dir, "log_switching_brand")
    output = Location(spark, str(tmp_path / "out"))
    result = log_switching.log_switching_brand(
        spark, tiny, categories=(category,), seller="self", out_dir=output.path
    )
    expected_sql = f"""
        SELECT * REPLACE (replace(scope_id, '_all_lvl3_', '_self_lvl3_') AS scope_id)
        FROM result WHERE {CATEGORY} = '{category}'"""
    assert_same_rows(
        result, fetch_sql_rows(first_party_dir, "log_switching_brand", expected_sql)
    )

    def read_output(name):
        return (
            scope_files(output, name, ScopeConfig("self", item_type="brand"), LOG_MODEL)
            .read(END_DATE)
            .drop("dt", "cid3")
        )

    assert_same_rows(
        read_output("switching_prob"), result.drop(CATEGORY, "page_views_switch")
    )
    assert (
        result.select("src_item_id")
        .subtract(read_output("sku_in_scope").select("item_id"))
        .isEmpty()
    )


def test_category_filter_does_not_change_customer_ranking(spark, small):
    category = largest_category(small, "user_classes")
    expected = fetch_sql_rows(
        small, "user_classes", f"FROM result WHERE {CATEGORY} = '{category}'"
    )
    assert_same_rows(
        halo.user_classes(spark, small, RunConfig(categories=(category,))), expected
    )


def test_baskets_include_all_known_user_purchases_without_thresholds(spark, tiny):
    options = SwitchingOptions(head_share=1, min_orders=1, max_orders=10**6)
    expected_sql = f"""
        SELECT {CATEGORY}, user_id, sale_day, {SKU}, sum(before_prefr_amount) FROM result
        SEMI JOIN (FROM result WHERE parent_sale_ord_id IS NOT NULL) USING ({CATEGORY}, user_id)
        WHERE user_id <> '-1' AND sale_qtty > 0 AND before_prefr_amount > 0 GROUP BY ALL"""
    baskets = order_switching.day_baskets(spark, tiny, options=options).drop(
        "seq", "sale_qtty", "basket_amount"
    )
    assert_same_rows(baskets, fetch_sql_rows(tiny, "scope_order_lines", expected_sql))


def test_daily_rerun_overwrites_only_its_date_partition(spark, tiny, small, tmp_path):
    previous_day = date(2017, 7, 31)
    previous_day_rows = shops.shop_substitution_daily(
        spark, tiny, previous_day, out_dir=str(tmp_path)
    ).collect()
    shops.shop_substitution_daily(spark, small, out_dir=str(tmp_path))
    shops.shop_substitution_daily(spark, tiny, out_dir=str(tmp_path))
    output_df = spark.read.orc(str(tmp_path / "shop_substitution"))
    assert previous_day_rows
    assert_same_rows(
        output_df.filter(f"dt = '{previous_day}'").drop("dt"), previous_day_rows
    )
    assert_same_rows(
        output_df.filter(f"dt > '{previous_day}'").drop("dt"),
        fetch_sql_rows(tiny, "shop_substitution_daily"),
    )


def test_out_of_order_daily_backfills_match_full_run(spark, tiny, tmp_path):
    for day in (
        date(2017, 7, day_of_month) for day_of_month in (27, 25, 31, 28, 26, 30, 29)
    ):
        assert not incremental.shop_volume_backfill(
            spark, tiny, day, day, out_dir=str(tmp_path)
        ).isEmpty()
    result = incremental.shop_volume_backfill(
        spark, "no such warehouse", out_dir=str(tmp_path)
    )
    assert_same_rows(result, fetch_sql_rows(tiny, "shop_volume_backfill"))


def test_missing_snapshot_returns_no_rows_and_leaves_partition_incomplete(
    spark, tiny, tmp_path, caplog
):
    day = date(2017, 8, 2)
    output = Location(spark, str(tmp_path))
    assert shops.shop_substitution_daily(
        spark, tiny, day, out_dir=output.path
    ).isEmpty()
    assert order_switching.order_switching(
        spark, tiny, RunConfig(day), out_dir=output.path
    ).isEmpty()
    assert not shops.substitution_table(output).is_finished(day)
    assert not scope_files(output, "switching_prob", ScopeConfig()).is_finished(day)
    assert "shop_snapshots has no snapshot of 2017-08-02" in caplog.text


def test_daily_run_output_is_independent_of_date_order(spark, tiny, tmp_path):
    later_df, earlier_df = (
        shops.daily_shop_run(
            spark, tiny, day, "shop_results", days=1, out_dir=str(tmp_path)
        )
        for day in (date(2017, 8, 1), date(2017, 7, 31))
    )
    assert_same_rows(later_df.union(earlier_df), fetch_sql_rows(tiny, "daily_shop_run"))
    output_df = spark.table("shop_results.shop_substitution_daily").filter(
        "dt = '2017-08-01'"
    )
    assert_same_rows(
        output_df.drop("dt"), fetch_sql_rows(tiny, "shop_substitution_daily")
    )
    assert all(file.endswith(".orc") for file in output_df.inputFiles())


def test_shop_substitution_can_exclude_self_pairs(spark, tiny):
    expected_sql = """
        SELECT from_shop_id, to_shop_id, page_views_switch / sum(page_views_switch) OVER (PARTITION BY from_shop_id)
        FROM result WHERE from_shop_id <> to_shop_id"""
    result = shops.shop_substitution_daily(spark, tiny, exclude_self=True)
    pairs = result.select("from_shop_id", "to_shop_id", "switch_prob")
    assert_same_rows(
        pairs, fetch_sql_rows(tiny, "shop_substitution_daily", expected_sql)
    )


def test_selection_input_uses_subclass_level_switching(spark, small, tmp_path):
    first_party_sql = "SELECT * REPLACE (if(type_code BETWEEN 1 AND 9, 10, type_code) AS type_code) FROM sku_snapshots"
    data_dir = copy_warehouse(small, tmp_path, {"sku_snapshots": first_party_sql})
    self_switching_sql = f"""
        SELECT {CATEGORY}, subclass, list(src_item_id), list(switching_prob) FROM result
        WHERE src_item_id = dst_item_id GROUP BY ALL ORDER BY count(*) DESC, 1, 2"""
    category, subclass, skus, probabilities = fetch_sql_rows(
        data_dir, "order_switching_level4", self_switching_sql
    )[0]
    expected = dict(zip(skus, probabilities))
    result = selection.selection_input(
        spark,
        data_dir,
        RunConfig(categories=(category,)),
        subclass,
        ModelOptions(trials=1),
    )
    rows = result.collect()
    assert any(row.selfswitching for row in rows)
    assert all(
        row.selfswitching == pytest.approx(expected.get(row[SKU])) for row in rows
    )


def test_all_monthly_stages_run_with_no_categories(spark, tiny, tmp_path):
    """Stages must accept an empty category list because failure isolation first tries them with no categories."""
    inputs = CategoryInputs(Warehouse(spark, tiny), RunConfig().period, categories=())
    run = monthly.MonthlyRun(
        inputs, Location(spark, str(tmp_path)), ScopeConfig(level="lvl4")
    )
    assert run.run() == []
    assert run.summary().isEmpty()
