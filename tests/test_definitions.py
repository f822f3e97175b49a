"""Check every job with an exactly specified result against its SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfshift.definitions import definition
from shelfshift.jobs import discover_jobs
from tests.comparison import assert_matches_sql

# Maps job names to SQL definition names where the two differ.
SQL_DEFINITION_ALIASES = {
    "order_switching": "order_switching_sku",
    "stream_click_sessions": "click_sessions",
    "stream_shop_substitution": "live_shop_substitution",
    "stream_order_dedupe": "clean_order_lines",
    "stream_weekly_sales": "weekly_sales",
    "stream_basket_transitions": "basket_transitions",
    "stream_candidate_upsert": "current_candidates",
    "stream_shop_gmv_windows": "shop_sales_windows",
}

# Model, approximation and search jobs, which are tested separately.
JOBS_WITHOUT_DEFINITION = {
    "approx_log_switching",
    "approx_primary_cutoff",
    "approx_profit_rate_quantiles",
    "approx_sku_reach",
    "assortment_impact",
    "assortment_selection",
    "attribute_matrix_wide",
    "consumer_decision_tree",
    "monthly_assortment_run",
    "net_profit_predict",
    "profit_model_holdout",
    "profit_model_tuning",
    "profit_rate_predict",
    "selection_input",
}

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name not in JOBS_WITHOUT_DEFINITION
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    tables_dir = request.config.getoption("--tables", None)
    data_dir = (
        str(data_root / tables_dir)
        if tables_dir
        else request.getfixturevalue("hostile")
    )
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(name: str) -> int:
        return assert_matches_sql(
            JOBS[name](spark, data_dir),
            data_dir,
            definition(SQL_DEFINITION_ALIASES.get(name, name)),
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(comparisons, name):
    assert comparisons[name].result() > 0
