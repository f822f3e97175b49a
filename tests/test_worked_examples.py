"""Test operators against small hand-calculated examples, including each rule's boundary cases."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, CATEGORY_LEVELS, SKU
from shelfshift.config import DateRange
from shelfshift.operators import (
    attributes,
    baskets,
    customers,
    halo,
    ledger,
    pivot,
    prices,
    shops,
    switching,
)
from tests.comparison import assert_same_rows
from tests.made_up import create_df

BASKET_SCHEMA = "c string, user_id string, seq bigint, item_id bigint, amount double, basket_amount double"


def test_head_skus_excludes_sku_exceeding_cumulative_share(spark):
    lines = [
        ("a", 1, 5.0),
        ("a", 3, 3.0),
        ("a", 2, 3.0),
        ("a", 4, None),
        ("a", 5, -1.0),
        ("b", 6, 9.0),
        ("c", 7, -1.0),
    ]
    df = create_df(
        spark,
        f"{CATEGORY} string, {SKU} bigint, sale_qtty double",
        [*lines, ("a", 99, 50.0)],
    )
    head_skus = baskets.head_skus(df.filter(f"{SKU} < 99"), [CATEGORY], 0.8)
    assert_same_rows(head_skus, [("a", 1, 5.0, 1, 0.5), ("a", 2, 3.0, 2, 0.8)])


def test_weeks_with_sales_are_counted_across_years(spark):
    period = DateRange(date(2015, 8, 1), date(2017, 7, 31))
    sales = [
        (0, 1.0),
        (1, 1.0),
        (7, 5.0),
        (7, -5.0),
        (62 * 7, 1.0),
        (63 * 7, 1.0),
        (64 * 7, 1.0),
        (730, 1.0),
    ]
    lines = [("a", 1, period.start + timedelta(days), amount) for days, amount in sales]
    df = create_df(
        spark,
        "c string, item_id bigint, sale_day date, before_prefr_amount double",
        lines,
    )
    assert_same_rows(baskets.steady_items(df, ["c"], period, 0, 5), [("a", 1, 6.0, 5)])
    assert baskets.steady_items(df, ["c"], period, 6.0, 5).isEmpty()


def test_adjusted_spend_is_allocated_proportionally_with_both_corrections(spark):
    rows = [
        ("a", "u", 1, 1, 30.0, 40.0),
        ("a", "u", 1, 2, 10.0, 40.0),
        ("a", "u", 2, 2, 20.0, 20.0),
    ]
    baskets_df = create_df(spark, BASKET_SCHEMA, rows).withColumn(
        "comp_index", F.lit(-0.5)
    )
    adjusted = switching.compute_adjusted_spend(
        baskets_df, create_df(spark, "c string, order_count bigint", [("a", 4)]), ["c"]
    )
    cr = -0.5 * 2 * 30 * 10 / 40 / 40
    ci = (1 - 2**2) / (1 + 2**2)
    assert_same_rows(
        adjusted.select(
            *switching.PAIR_KEYS, "spendswitch", "cr", "ci", "spendswitch_ad"
        ),
        [(1, 2, 45.0, cr, ci, 45 * (1 + cr) * (1 + ci)), (2, 2, 15.0, 0.0, 0.0, 15.0)],
    )


def test_theil_index_for_uniform_skewed_and_single_item_spend(spark):
    purchases = [
        ("a", "even", 1, 5),
        ("a", "even", 2, 5),
        ("a", "one", 1, 7),
        ("a", "skew", 1, 3),
        ("a", "skew", 2, 1),
    ]
    rows = [
        (c, user, 1, item, float(amount), 0.0)
        for c, user, item, amount in [*purchases, ("b", "one", 3, 2)]
    ]
    items = create_df(spark, "c string, item_id bigint", [("a", 1), ("a", 2), ("b", 3)])
    theil = (0.75 * math.log(1.5) + 0.25 * math.log(0.5)) / math.log(2)
    assert_same_rows(
        switching.compute_customer_concentration(
            create_df(spark, BASKET_SCHEMA, rows), items, ["c"]
        ),
        [
            ("a", "even", 2, 2, 0.0, 1.0),
            ("a", "one", 1, 2, 1.0, -1.0),
            (
                "a",
                "skew",
                2,
                2,
                theil,
                (1 - 2 * theil) / (2 * theil * theil - 2 * theil + 1),
            ),
            ("b", "one", 1, 1, None, None),
        ],
    )


def test_primary_customer_share_is_relative_to_max_cumulative_spend(spark):
    totals = [
        ("a", "x", 60),
        ("c", "x", 20),
        ("b", "x", 20),
        ("d", "x", -30),
        ("e", "y", -5),
    ]
    ranking = customers.rank_customers_by_spend(
        create_df(spark, "user_id string, cover string, total_cents bigint", totals),
        0.8,
    )
    assert_same_rows(
        ranking.select("user_id", "rank", "cum_share", "is_primary"),
        [
            ("a", 1, 0.6, True),
            ("b", 2, 0.8, True),
            ("c", 2, 1.0, False),
            ("d", 4, 0.7, True),
            ("e", 1, None, False),
        ],
    )


def test_tied_customers_share_a_class_and_small_categories_have_no_focus_customers(
    spark,
):
    rows = [
        ("top1", "big", 1, 2),
        ("top2", "big", 50, 100),
        *((f"u{n}", "big", 1, 3 + n) for n in range(18)),
    ]
    rows += [(f"u{n}", "small", 1, 3 + n) for n in range(19)]
    spend = create_df(
        spark,
        f"user_id string, {CATEGORY} string, category_cents bigint, total_cents bigint",
        rows,
    )
    classes = customers.classify_primary_customers(
        spend.selectExpr("*", "'x' AS cover", "true AS is_primary"), 0.05
    )
    assert_same_rows(
        classes.filter("user_class = 'focus'").select("user_id"), [("top1",), ("top2",)]
    )


def test_halo_factors_with_single_focus_customer(spark):
    schema = f"user_id string, {SKU} bigint, sku_cents bigint, user_class string, category_cents bigint"
    rows = [
        ("f", 1, 1000, "focus", 1000),
        ("p", 1, 2000, "primary", 2000),
        ("o", 1, 1000, "other", None),
    ]
    rows += [("g", 2, 1000, "focus", 1000)]
    classified_spend = create_df(spark, schema, rows).selectExpr(
        "*",
        "5000L AS total_cents",
        "'x' AS cover",
        *(f"'3' AS {level}" for level in CATEGORY_LEVELS),
    )
    self_switching = create_df(
        spark, f"{CATEGORY} string, {SKU} bigint, selfswitching double", [("3", 1, 0.5)]
    )

    def compute_factors(missing_class_as_zero):
        sales = halo.class_sales(classified_spend, missing_class_as_zero)
        losses = halo.expected_loss(
            classified_spend, halo.compute_loss_weights(sales, self_switching)
        )
        return halo.compute_halo_factors(sales, losses).select(
            SKU, "alpha", "halo_factor"
        )

    # At a loss probability of 0.25, direct loss is 0.25 * 10 and total loss is 0.25 * 50, so alpha = 12.5 / 2.5.
    assert_same_rows(
        compute_factors(False), [(1, 5.0, (5 * 10 + 20 + 10) / 40), (2, 5.0, 1.0)]
    )
    assert_same_rows(compute_factors(True), [(1, 5.0, 2.0), (2, 5.0, 5.0)])


def test_sales_rank_neighbours_handle_tied_ranks(spark):
    totals = [
        ("g", "a", 9),
        ("g", "b", 5),
        ("g", "c", 5),
        ("g", "d", 1),
        ("h", "d", 2),
        ("h", "a", 9),
    ]
    df = create_df(spark, "group_id string, vender_id string, sold bigint", totals)
    pairs = shops.find_sales_rank_neighbours(
        df.selectExpr("*", "'cid3' AS mode", "DATE '2017-07-31' AS dt"), max_gap=2
    )
    actual = {
        f"{row.group_id}:{row.vender_id}{row.similar_vender_id}"
        for row in pairs.collect()
    }
    assert actual == {
        "g:ab",
        "g:ac",
        "g:ba",
        "g:bc",
        "g:bd",
        "g:ca",
        "g:cb",
        "g:cd",
        "h:ad",
        "h:da",
    }


def test_tiered_trimming_applies_only_above_row_threshold(spark):
    by_sku = {
        1: [1, 2, 3, 10],
        2: [-1e12, 2, 2, 2, 9],
        3: [5] * 11 + [8],
        4: list(range(13)),
        5: [-1, 1],
    }
    rows = [("a", sku, float(rate)) for sku, rates in by_sku.items() for rate in rates]
    rates = create_df(spark, f"{CATEGORY} string, {SKU} bigint, rate double", rows)
    trimmed = ledger.build_rate_labels(rates, trim_above=len(rows) - 1).select(
        SKU, "profit_rate"
    )
    assert_same_rows(trimmed, [(1, 4.0), (2, 2.0), (3, 5.0), (4, 6.5)])
    untrimmed = (
        ledger.build_rate_labels(rates, trim_above=len(rows))
        .filter(f"{SKU} > 2")
        .select(SKU, "profit_rate")
    )
    assert_same_rows(untrimmed, [(3, 5.25), (4, 6.0)])


def test_rate_bounds_widen_with_category_size(spark):
    sizes = create_df(
        spark, "n int", [(498,), (500,), (15_000,), (35_000,)]
    ).selectExpr("n", "explode(sequence(1, n)) i")
    rates = sizes.selectExpr(
        f"string(n) AS {CATEGORY}", f"n AS {SKU}", "if(i % 2 = 0, 1D, -1D) AS rate"
    )
    assert_same_rows(
        ledger.compute_bounded_rates(rates).select(
            SKU, "lower_bound", "upper_bound", "dropped_rows"
        ),
        [
            (498, -1.0, 2.0, 249),
            (500, -1.25, 2.25, 0),
            (15_000, -1.75, 2.75, 0),
            (35_000, -2.0, 2.75, 0),
        ],
    )


def test_selling_prices_are_exact_and_truncated_toward_zero(spark):
    sales = [
        (1, 1, 1, 0.1),
        (1, 2, 1, 0.7),
        (1, 3, 1, 2.2),
        *[(2, 4, 2, -7.0)] * 3,
        (3, 5, 1, 5.0),
        (3, 6, 1, 5.0),
    ]
    sales += [(4, 7, 1, 5.0), (4, 8, 1, 5.0), (4, 9, -2, -1.0)]
    orders = create_df(
        spark,
        f"{SKU} bigint, sale_ord_id bigint, sale_qtty double, before_prefr_amount double",
        sales,
    )
    constants = {
        CATEGORY: "a",
        "user_id": None,
        "parent_sale_ord_id": 1,
        "after_prefr_amount": 0.0,
    }
    constants["sale_ord_tm"] = datetime(2017, 1, 1)
    orders = orders.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    assert_same_rows(prices.compute_selling_prices(orders), [("a", 1, 1), ("a", 2, -3)])


def test_null_timestamp_line_affects_price_but_not_eligibility(spark):
    noon = datetime(2017, 1, 1, 12)
    sales = [(1, order, noon, 10.0) for order in range(3)] + [
        (2, order, noon, 10.0) for order in range(2)
    ]
    sales += [(1, 9, None, 50.0), (1, 9, None, 50.0), (2, 9, None, 50.0)]
    schema = f"{SKU} bigint, sale_ord_id bigint, sale_ord_tm timestamp_ntz, before_prefr_amount double"
    constants = {
        CATEGORY: "a",
        "user_id": "u",
        "parent_sale_ord_id": 1,
        "sale_qtty": 1.0,
        "after_prefr_amount": 0.0,
    }
    orders = create_df(spark, schema, sales).withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    assert_same_rows(
        prices.compute_selling_prices(orders), [("a", 1, (3 * 10 + 50) // 4)]
    )


def test_attribute_imputation_depends_on_missing_rate(spark):
    values = {
        "品牌": ["x"] * 4 + [None],
        "rare": ["b", "b", "a/z", "a/z", None],
        "common": ["v", "v", "v", None],
    }
    cells = [
        ("c", sku, 0, name, value)
        for name, column in values.items()
        for sku, value in enumerate(column)
    ]
    matrix = create_df(
        spark,
        f"{CATEGORY} string, sku_id bigint, web_id int, attr_name string, attr_value string",
        cells,
    )
    imputed = attributes.impute_attributes(
        matrix, attributes.profile_attributes(matrix)
    )
    filled = imputed.filter("was_missing").select("attr_name", "attr_value")
    assert_same_rows(filled, [("品牌", "缺失"), ("rare", "a"), ("common", "其它")])


def test_sanitized_column_names_are_unique():
    columns = pivot.sanitize_column_names(
        ["Size", "size", "a.b", "a b", "", "sku_id", "品牌"], taken=["sku_id"]
    )
    assert list(columns.values()) == [
        "Size",
        "size_2",
        "a_b",
        "a_b_2",
        "_",
        "sku_id_2",
        "品牌",
    ]
