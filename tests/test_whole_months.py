"""End-to-end tests for monthly level-4 runs, assortment runs and standalone jobs sharing an output directory."""

import pytest

from shelfshift.codes import CATEGORY, SUBCLASS
from shelfshift.config import ModelOptions, RunConfig
from shelfshift.plans import monthly, order_switching, selection
from shelfshift.plans.scope_results import read_published_rows
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.storage import Location
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.made_up import copy_warehouse

LONG_SUBCLASS = "奶酪_/" * 250


@pytest.fixture(scope="module")
def warehouse(tiny, tmp_path_factory):
    """Copy the warehouse, giving the subclass with the most switching rows a very long synthetic name."""
    size_query = "SELECT subclass FROM result GROUP BY 1 ORDER BY count(*) DESC, 1"
    (largest,) = fetch_sql_rows(tiny, "order_switching_level4", size_query)[0]
    is_largest = f"attr_name = '{SUBCLASS}' AND attr_value = '{largest}'"
    query = f"SELECT * REPLACE (if({is_largest}, '{LONG_SUBCLASS}', attr_value) AS attr_value) FROM sku_attributes"
    return copy_warehouse(
        tiny, tmp_path_factory.mktemp("in"), {"sku_attributes": query}
    )


@pytest.fixture(scope="module")
def settings(tmp_path_factory):
    return {
        "model": ModelOptions(trials=1),
        "out_dir": str(tmp_path_factory.mktemp("out")),
    }


@pytest.fixture(scope="module")
def months(spark, warehouse, settings):
    """Run the level-4 job with a failure in the long-named subclass, run the assortment job, then resume level 4."""
    original_switch = monthly.MonthlyRun._switch

    def fail_for_long_subclass(run, item_type, inputs):
        if (
            item_type == "sku"
            and not inputs.subclass_members()
            .filter("length(subclass) = 1000")
            .isEmpty()
        ):
            raise ArithmeticError("made-up fault")
        original_switch(run, item_type, inputs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(monthly.MonthlyRun, "_switch", fail_for_long_subclass)
        partial = monthly.monthly_level4_run(spark, warehouse, **settings).collect()
    assortment = monthly.monthly_assortment_run(
        spark, warehouse, database="assortments", **settings
    ).collect()
    resumed = monthly.monthly_level4_run(
        spark, warehouse, strict=True, **settings
    ).collect()
    return {"partial": partial, "assortment": assortment, "resumed": resumed}


def test_subclass_failure_is_isolated(months):
    missing = {row[:3] for row in months["resumed"]} - {
        row[:3] for row in months["partial"]
    }
    assert {(result, subclass) for result, _, subclass in missing} == {
        ("sku_switching", LONG_SUBCLASS)
    }


def test_resumed_level4_run_produces_complete_results(months, warehouse):
    assert_same_rows(months["resumed"], fetch_sql_rows(warehouse, "monthly_level4_run"))


def test_long_subclass_name_is_preserved_in_stored_and_published_results(
    spark, months, warehouse, settings
):
    inputs = CategoryInputs.of(spark, warehouse, RunConfig())
    out = Location(spark, settings["out_dir"])
    sku_rows, brand_rows = (
        fetch_sql_rows(
            warehouse, name, "SELECT scope_id, subclass, switching_prob FROM result"
        )
        for name in ("order_switching_level4", "order_switching_brand_level4")
    )
    stored = order_switching.read_switching(
        inputs, out, order_switching.SELF_OPERATED_SUBCLASS_KIND
    )
    published = read_published_rows(
        inputs,
        out,
        "switching_prob",
        order_switching.SELF_OPERATED_SUBCLASS_KIND,
        "scope_desc",
    )
    assert_same_rows(stored.select("scope_id", "subclass", "switching_prob"), sku_rows)
    assert_same_rows(
        published.select("scope_id", "scope_desc", "switching_prob"),
        sku_rows + brand_rows,
    )


def test_level3_jobs_return_only_their_own_scopes(spark, months, warehouse, settings):
    published = order_switching.publish_scope_results(
        spark, warehouse, recompute=False, out_dir=settings["out_dir"]
    )
    assert_same_rows(published, fetch_sql_rows(warehouse, "publish_scope_results"))
    monthly_result = monthly.monthly_category_run(spark, warehouse, **settings)
    assert_same_rows(monthly_result, fetch_sql_rows(warehouse, "monthly_category_run"))


@pytest.mark.parametrize(
    ("count", "definition", "condition"),
    [
        ("candidates", "candidate_base", "true"),
        ("switching_rows", "publish_scope_results", "true"),
        ("loyal_halo_rows", "loyal_halo", "true"),
        ("all_halo_rows", "all_halo", "true"),
        (
            "predicted_rows",
            "candidate_switching",
            "predicted_selfswitching IS NOT NULL",
        ),
        ("assortment_rows", "candidate_base", "true"),
    ],
)
def test_assortment_run_reports_published_row_counts(
    months, warehouse, count, definition, condition
):
    query = f"SELECT COLUMNS('^(cid3|{CATEGORY})$'), count(*) FROM result WHERE {condition} GROUP BY ALL"
    reported_counts = [
        (row.cid3, row[count]) for row in months["assortment"] if row[count]
    ]
    assert_same_rows(reported_counts, fetch_sql_rows(warehouse, definition, query))


def test_assortment_run_publishes_catalog_tables_and_is_idempotent(
    spark, months, warehouse, settings
):
    tree = selection.consumer_decision_tree(spark, warehouse)
    assert_same_rows(
        spark.table("assortments.cdt")
        .withColumnRenamed("cid3", CATEGORY)
        .select(*tree.columns),
        tree,
    )
    assert_same_rows(
        spark.table("assortments.all_halo").drop("dt", "category_code"),
        fetch_sql_rows(warehouse, "all_halo"),
    )
    assert all(
        row.impact_rows == (row.assortment_rows > 0) for row in months["assortment"]
    )
    rerun_result = monthly.monthly_assortment_run(
        spark, warehouse, database="assortments", **settings
    )
    assert_same_rows(rerun_result, months["assortment"])
