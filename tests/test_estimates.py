"""Check that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfshift.codes import SKU
from shelfshift.operators import browsing, customers, profiling
from shelfshift.plans.extracts import approx_sku_reach
from shelfshift.plans.halo import approx_primary_cutoff
from shelfshift.plans.log_switching import approx_log_switching
from shelfshift.plans.profit import approx_profit_rate_quantiles
from tests.comparison import assert_same_rows, connect, fetch_sql_rows
from tests.made_up import create_df


def test_reach_is_close_to_exact_counts(spark, hostile):
    with connect(hostile) as connection:
        exact = connection.sql("""
            SELECT sku, sum(viewed), sum(1 - viewed), count(DISTINCT person) FILTER (viewed = 1),
                   count(DISTINCT person) FILTER (viewed = 0 AND person <> '-1')
            FROM (SELECT sku_id AS sku, 1 AS viewed, user_log_acct AS person FROM page_views
                  UNION ALL SELECT item_sku_id, 0, user_id FROM order_lines WHERE sale_ord_valid_flag = 1)
            WHERE sku IS NOT NULL GROUP BY sku ORDER BY sku""").fetchall()
    for row, expected in zip(
        sorted(approx_sku_reach(spark, hostile).collect()), exact, strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.03)


def test_hot_sku_reach_ignores_duplicate_rows(spark):
    def estimate_distinct_users(num_rows, num_partitions):
        views = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            f"1 AS {SKU}", "string(id * 7919 % 50000) AS person"
        )
        return profiling.estimate_reach(views, F.col("person")).first().people

    assert (
        estimate_distinct_users(50_000, 1)
        == estimate_distinct_users(150_000, 5)
        == pytest.approx(50_000, rel=0.03)
    )


def test_approx_switching_finds_all_strong_substitutes_within_error_bound(
    spark, hostile
):
    query = "SELECT item_third_cate_cd, src_item_id, dst_item_id, switching_prob FROM result"
    exact = {
        row[:3]: row[3] for row in fetch_sql_rows(hostile, "log_switching_sku", query)
    }
    rows = approx_log_switching(spark, hostile).collect()
    estimates = {row[:3]: row[3] for row in rows}
    assert len(estimates) == len(rows)
    assert {pair for pair, probability in exact.items() if probability >= 0.1} <= set(
        estimates
    )
    assert all(
        -1e-12 < exact[pair] - estimate < 0.015 and estimate >= 0.085
        for pair, estimate in estimates.items()
    )


def test_crawler_session_yields_only_heavy_hitter_destinations(spark):
    counts = spark.range(20_001).selectExpr(
        "'crawler' AS s", "id AS item_id", "if(id = 0, 20000L, 1L) AS views"
    )
    estimates = browsing.estimate_view_switching(counts, ["s"], [], 0.1, 0.015)
    assert_same_rows(
        estimates.groupBy("dst_item_id", "switching_prob").count(), [(0, 0.5, 20_001)]
    )


def test_primary_cutoff_matches_cumulative_spend_threshold(spark, hostile):
    query = """
        SELECT cover, count(*), max(cum_net_sales), max(total_net_sales) FILTER (cum_share >= 0.8)
        FROM result WHERE total_net_sales > 0 GROUP BY cover"""
    assert_same_rows(
        approx_primary_cutoff(spark, hostile),
        fetch_sql_rows(hostile, "user_spend_ranking", query),
    )


def test_primary_cutoff_handles_near_ties_and_outliers(spark):
    totals = [("close", 1_000_000 + n) for n in range(1, 100)] + [
        ("whale", 10**9),
        ("whale", 1),
        ("none", -5),
    ]
    cutoffs = customers.compute_primary_cutoff(
        create_df(spark, "cover string, total_cents bigint", totals), 0.8
    )
    assert_same_rows(
        cutoffs.select("cover", "user_count", "cutoff"),
        [("close", 99, 10_000.2), ("whale", 2, 1e7)],
    )


def test_quantiles_are_within_rank_error_bound(spark, hostile):
    rates = defaultdict(list)
    for category, _, rate in fetch_sql_rows(
        hostile, "usable_rates", "SELECT * FROM result ORDER BY rate"
    ):
        rates[category].append(rate)
    result = approx_profit_rate_quantiles(spark, hostile).collect()
    assert {row[0]: row.usable_rows for row in result} == {
        code: len(values) for code, values in rates.items()
    }
    for category, row_count, *estimates in result:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert (
                bisect_left(rates[category], estimate)
                <= (quantile + 0.002) * row_count + 1
            )
            assert (
                bisect_right(rates[category], estimate)
                >= (quantile - 0.002) * row_count - 1
            )
