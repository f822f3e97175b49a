"""Tests for physical plan properties that cannot be verified from results on small tables."""

import re
from functools import partial

import pytest

from shelfshift.config import RUN_DATE, ModelOptions
from shelfshift.operators import browsing
from shelfshift.plans import extracts, features, log_switching, order_switching, profit
from shelfshift.sources.merged_table import MergedTable
from shelfshift.storage import Location

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def explain(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


def test_order_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny, explain):
    plan = explain(order_switching.scope_order_lines(spark, tiny))
    (scan,) = re.findall(r"FileScan .*order_lines.*", plan)
    pushed_filters, read_schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: (.*)", scan
    ).groups()
    assert (
        "GreaterThanOrEqual(dt,2016-08-01)" in pushed_filters
        and "EqualTo(sale_ord_valid_flag,1)" in pushed_filters
    )
    assert "pop_vender_id" not in read_schema


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (order_switching.order_switching, "order_lines"),
        (
            partial(profit.profit_rate_predict, options=ModelOptions(trials=1)),
            "profit_loss",
        ),
    ],
)
def test_job_scans_largest_table_once(spark, tiny, job, table):
    def count_scans() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        job_runs = (
            executions.apply(i)
            for i in range(executions.size())
            if executions.apply(i).description() == table
        )
        return sum(
            len(
                re.findall(
                    rf"Location: .*/{table}\.parquet", run.physicalPlanDescription()
                )
            )
            for run in job_runs
        )

    spark.sparkContext.setJobDescription(table)
    try:
        job(spark, tiny).collect()
    finally:
        spark.sparkContext.setJobDescription(None)
    assert count_scans() == 1


def test_small_batch_avoids_full_history_scan(spark, tmp_path):
    def count_scanned_rows(plan) -> int:
        if plan.nodeName().startswith("Scan"):
            return plan.metrics().apply("numOutputRows").value()
        if plan.nodeName().endswith("QueryStage"):
            return count_scanned_rows(plan.plan())
        return sum(
            count_scanned_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    table = MergedTable(
        Location(spark, str(tmp_path)), "user_id string, id bigint", key="user_id"
    )
    history_df = table.apply(
        "history", spark.range(500_000).selectExpr("'u' || id div 5 AS user_id", "id")
    )
    user_history_df = table.earlier_rows(
        "next", history_df.filter("id = 37").select("user_id")
    )
    assert sorted(row.id for row in user_history_df.collect()) == [35, 36, 37, 38, 39]
    assert (
        count_scanned_rows(
            user_history_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        < 5000
    )


def test_click_extract_avoids_shuffle(spark, tiny, explain):
    plan = explain(extracts.extract_click_log(spark, tiny))
    assert "In(bs, " in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [log_switching.top_substitutes, profit.profit_rate_labels]
)
def test_top_k_limit_is_applied_before_shuffle(spark, tiny, explain, job):
    assert re.search(r"WindowGroupLimit .*Partial", explain(job(spark, tiny)))


def test_view_pairs_are_computed_once_for_counts_and_totals(spark, tiny, explain):
    analysis = log_switching.LogSwitching.of(spark, tiny, RUN_DATE, None)
    pairs_df = browsing.count_view_pairs(
        analysis.view_counts(), analysis.session, analysis.scope
    )
    switching_df = browsing.compute_view_switching(pairs_df, analysis.scope)
    switching_df.collect()
    assert len(re.findall(r"Join \[_group_hash", explain(switching_df))) == 1


def test_profit_features_does_not_force_broadcast(spark, tiny, explain):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition",
        explain(features.profit_features(spark, tiny)),
    )
