"""End-to-end job tests on skewed tables where one session, checkout or SKU accounts for a third of the rows."""

import pytest

from shelfshift.definitions import definition
from shelfshift.jobs import discover_jobs
from shelfshift.operators.pairing import TILE_SIZE
from tests.comparison import assert_matches_sql, fetch_sql_rows
from tests.made_up import copy_warehouse


def with_hot_values(table: str, **values: str) -> str:
    replacements = (
        f"if(hash({table}) % 3 = 0, {value}, {column}) AS {column}"
        for column, value in values.items()
    )
    return f"SELECT * REPLACE ({', '.join(replacements)}) FROM {table}"


@pytest.fixture(scope="module")
def skewed(small, tmp_path_factory):
    # Inject hot keys: a crawler, a customer with two very large checkouts, and a SKU with very many matches.
    noon = "TIMESTAMP '2017-07-01 12:00:00'"
    crawler = {
        "session_id": "'bot'",
        "user_log_acct": "'bot'",
        "bs": "'1'",
        "request_tm": noon,
    }
    bulk_buyer = {
        "user_id": "'whale'",
        "parent_sale_ord_id": "(hash(sale_ord_id) % 2)::BIGINT",
        "sale_ord_tm": f"{noon} + to_days((hash(sale_ord_id) % 2)::INT)",
    }
    overrides = {
        "page_views": with_hot_values("page_views", **crawler),
        "order_lines": with_hot_values("order_lines", **bulk_buyer),
        "shop_sku_matches": with_hot_values("shop_sku_matches", sku_id1="7"),
    }
    return copy_warehouse(small, tmp_path_factory.mktemp("skewed"), overrides)


def test_skewed_groups_exceed_tile_size(skewed):
    views_query = "SELECT count(DISTINCT item_sku_id) FROM result WHERE session_id = 'bot' GROUP BY item_third_cate_cd"
    baskets_query = "SELECT count(*) FROM result WHERE user_id = 'whale' GROUP BY item_third_cate_cd, seq"
    assert max(fetch_sql_rows(skewed, "sku_views", views_query))[0] > TILE_SIZE
    assert max(fetch_sql_rows(skewed, "day_baskets", baskets_query))[0] > TILE_SIZE


@pytest.mark.parametrize(
    "name",
    ["log_switching_sku", "spend_switch_raw", "user_classes", "matched_product_groups"],
)
def test_results_match_sql_on_skewed_data(spark, skewed, name):
    assert (
        assert_matches_sql(
            discover_jobs()[name](spark, skewed), skewed, definition(name)
        )
        > 0
    )
