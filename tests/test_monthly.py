"""Tests for the monthly run and its jobs: stored outputs, failure recovery and idempotent reruns."""

from pathlib import Path

import pytest

from shelfshift.codes import CATEGORY
from shelfshift.config import (
    HaloOptions,
    ModelOptions,
    RunConfig,
    ScopeConfig,
    SwitchingOptions,
)
from shelfshift.plans import extracts, halo, monthly, profit, scope_results
from shelfshift.plans.order_switching import order_switching
from shelfshift.plans.stages import StageRunner
from shelfshift.sources.inputs import EXTRACT_TABLES, CategoryInputs
from shelfshift.sources.run_log import (
    FAILED,
    FINISHED,
    PARTIAL,
    SKIPPED,
    Outcome,
    RunLog,
)
from shelfshift.storage import Location
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.made_up import copy_warehouse

END_DATE = RunConfig().end_date
FAST_MODEL_OPTIONS = ModelOptions(trials=1)


def list_part_files(folder: Path, path_contains: str = "") -> set[Path]:
    return {file for file in folder.rglob("part-*") if path_contains in str(file)}


@pytest.fixture(scope="module")
def categories(tiny):
    """Return the categories that have switching results, ordered by descending row count."""
    query = f"SELECT {CATEGORY} FROM result GROUP BY 1 ORDER BY count(*) DESC"
    return [code for (code,) in fetch_sql_rows(tiny, "order_switching_sku", query)]


@pytest.fixture
def runner(spark, tmp_path):
    return StageRunner(RunLog(Location(spark, str(tmp_path))), lambda: list("abcdefgh"))


def test_failed_category_is_isolated_and_retried_alone(runner):
    processed, failing = [], {"c"}

    def process(codes):
        if failing & set("abcdefgh" if codes is None else codes):
            raise ArithmeticError("made-up fault")
        processed.extend(codes)

    outcome = runner.run("stage", process)
    assert (outcome.status, outcome.unfinished) == (
        PARTIAL,
        {"c": "ArithmeticError: made-up fault"},
    )
    failing.clear()
    assert (
        runner.run("stage", process).status
        == runner.run("stage", process).status
        == FINISHED
    )
    assert "".join(processed) == "abdefghc"


def test_stage_defers_categories_unfinished_upstream(runner):
    calls = []
    assert (
        runner.run(
            "stage", calls.append, [Outcome(PARTIAL, unfinished={"c": "fault"})]
        ).status
        == PARTIAL
    )
    assert runner.run("stage", calls.append, [Outcome(FINISHED)]).status == FINISHED
    assert calls == [tuple("abdefgh"), ("c",)]


def test_stage_fails_fast_on_category_independent_error(runner):
    calls = []

    def process(codes):
        calls.append(codes)
        raise OSError("made-up outage")

    with pytest.raises(OSError):
        runner.run("stage", process)
    assert calls == [None, ()] and runner.run_log.last("stage").status == FAILED


@pytest.fixture(scope="module")
def resumed_run(spark, tiny, categories, tmp_path_factory):
    """Run the pipeline with the halo and prediction stages failing for one category, then resume it."""
    folder = tmp_path_factory.mktemp("monthly")

    def fail_for_largest_category(stage):
        def wrapper(run, inputs):
            if inputs.categories is None or categories[0] in inputs.categories:
                raise ArithmeticError("made-up fault")
            stage(run, inputs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("_loyal_halo", "_predict_rates"):
            patch.setattr(
                monthly.MonthlyRun,
                name,
                fail_for_largest_category(getattr(monthly.MonthlyRun, name)),
            )
        first = monthly.monthly_category_run(
            spark, tiny, model=FAST_MODEL_OPTIONS, out_dir=str(folder)
        ).collect()
    first_run_files = list_part_files(folder)
    second = monthly.monthly_category_run(
        spark, tiny, model=FAST_MODEL_OPTIONS, out_dir=str(folder)
    ).collect()
    return {
        "folder": folder,
        "first": first,
        "files_of_first": first_run_files,
        "second": second,
    }


@pytest.fixture
def out(spark, resumed_run):
    return Location(spark, str(resumed_run["folder"]))


def test_failed_category_blocks_only_its_own_downstream_stages(resumed_run, categories):
    missing = {
        row[:2] for row in set(resumed_run["second"]) - set(resumed_run["first"])
    }
    blocked_results = (
        "loyal_halo",
        "all_halo",
        "profit_rate_predict",
        "selection_input",
    )
    assert missing == {(result, categories[0]) for result in blocked_results}


def test_resumed_run_predictions_match_clean_run(spark, tiny, out):
    clean_df = profit.profit_rate_predict(spark, tiny, options=FAST_MODEL_OPTIONS)
    assert not clean_df.filter("scored").isEmpty()
    assert_same_rows(
        profit.prediction_table(out, "profit_rate")
        .read(END_DATE)
        .select(*clean_df.columns),
        clean_df,
    )


def test_restart_preserves_completed_outputs(spark, tiny, resumed_run):
    folder = resumed_run["folder"]
    files = list_part_files(folder)
    assert resumed_run["files_of_first"] < files
    rerun_df = monthly.monthly_category_run(
        spark, tiny, model=FAST_MODEL_OPTIONS, out_dir=str(folder)
    )
    assert_same_rows(rerun_df, resumed_run["second"])
    assert list_part_files(folder) == files


def test_resumed_run_produces_all_results(tiny, resumed_run):
    assert_same_rows(
        resumed_run["second"], fetch_sql_rows(tiny, "monthly_category_run")
    )


def test_stored_results_match_sql_definitions(out, tiny):
    published_df = scope_results.published_table(out, "switching_prob").read(END_DATE)
    assert_same_rows(published_df, fetch_sql_rows(tiny, "publish_scope_results"))
    scopes_df = (
        scope_results.published_table(out, "scope").read(END_DATE).drop("dt", "cid3")
    )
    assert_same_rows(
        scopes_df, (row[:8] for row in fetch_sql_rows(tiny, "scope_catalog"))
    )
    pairs_df = (
        scope_results.published_table(out, "spendswitch")
        .read(END_DATE)
        .filter("endswith(scope_id, '_sku')")
    )
    columns = [
        "from_item_id",
        "item_id",
        "spendswitch",
        "cr",
        "spendswitch_ca",
        "ci",
        "spendswitch_ad",
    ]
    assert_same_rows(
        pairs_df.select("cid3", *columns), fetch_sql_rows(tiny, "spend_switch_adjusted")
    )
    skus_df = (
        scope_results.published_table(out, "sku_in_scope")
        .read(END_DATE)
        .filter("item_type = 'sku'")
    )
    assert_same_rows(
        skus_df.select("cid3", "item_id"),
        (row[:2] for row in fetch_sql_rows(tiny, "head_skus")),
    )
    for table in (halo.loyal_halo_table(out), halo.loyal_halo_files(out)):
        assert_same_rows(
            table.read(END_DATE).drop("dt"), fetch_sql_rows(tiny, "loyal_halo")
        )
    assert_same_rows(
        halo.all_halo_table(out).read(END_DATE).drop("dt"),
        fetch_sql_rows(tiny, "all_halo"),
    )


@pytest.mark.parametrize("name", EXTRACT_TABLES)
def test_staged_rows_are_unchanged(spark, out, tiny, name):
    direct = CategoryInputs.of(spark, tiny, RunConfig())
    staged = CategoryInputs(
        direct.warehouse, direct.period, staging=extracts.staging_folder(out)
    )
    assert_same_rows(
        staged.extract(name).select(*direct.extract(name).columns), direct.extract(name)
    )


def test_staging_logs_each_extract_and_retries_without_duplicates(
    spark, tiny, tmp_path
):
    data_dir = copy_warehouse(tiny, tmp_path / "in")
    out_dir = str(tmp_path / "out")
    # Simulate a corrupt source table.
    (tmp_path / "in" / "shop_gmv.parquet").write_text("this is not Parquet")
    with pytest.raises(Exception, match="shop_gmv"):
        extracts.stage_category_inputs(spark, data_dir, out_dir=out_dir)
    log = extracts.staging_log(Location(spark, out_dir), END_DATE)
    assert {name: log.last(name).status for name in EXTRACT_TABLES} == {
        **dict.fromkeys(EXTRACT_TABLES, FINISHED),
        "gmv": FAILED,
    }

    counts_df = extracts.stage_category_inputs(spark, tiny, out_dir=out_dir)
    assert_same_rows(counts_df, fetch_sql_rows(tiny, "stage_category_inputs"))
    assert (log.last("gmv").status, log.last("brands").status) == (FINISHED, SKIPPED)


def test_rerun_overwrites_scope_and_publishes_only_new_results(
    spark, tiny, categories, tmp_path
):
    out, (target, other) = Location(spark, str(tmp_path)), categories[:2]
    switching_df = order_switching(spark, tiny, out_dir=out.path)
    scope_results.publish(out, END_DATE)
    other_files = list_part_files(tmp_path, f"cid3={other}")
    published_files = list_part_files(tmp_path / "published")

    order_switching(
        spark,
        tiny,
        RunConfig(categories=(target,)),
        options=SwitchingOptions(min_weeks=99),
        out_dir=out.path,
    )
    stored_df = scope_results.scope_files(out, "switching_prob", ScopeConfig()).read(
        END_DATE
    )
    assert_same_rows(
        stored_df.drop("dt", "cid3"),
        switching_df.filter(f"{CATEGORY} <> '{target}'").drop(CATEGORY),
    )
    scope_results.publish(out, END_DATE, [target])
    assert list_part_files(tmp_path, f"cid3={other}") == other_files
    assert {
        file.parents[2].name for file in published_files - list_part_files(tmp_path)
    } == {"scope", "sku_in_scope"}


def test_halo_reuses_stored_switching_and_raises_if_missing(spark, tiny, tmp_path):
    with pytest.raises(FileNotFoundError, match="all-lvl3-sku"):
        halo.loyal_halo(spark, tiny, recompute=False, out_dir=str(tmp_path))
    order_switching(
        spark, tiny, options=SwitchingOptions(min_weeks=99), out_dir=str(tmp_path)
    )
    no_switching_df = halo.loyal_halo(
        spark, tiny, recompute=False, out_dir=str(tmp_path)
    )
    assert_same_rows(
        no_switching_df.select("alpha", "halo_factor").distinct(), [(1.0, 1.0)]
    )


def test_stored_switching_is_reused_only_for_processed_categories(
    spark, tiny, categories, tmp_path
):
    completed_run, other_run = (
        RunConfig(categories=(code,)) for code in categories[:2]
    )
    order_switching(spark, tiny, completed_run, out_dir=str(tmp_path))
    for run in (other_run, RunConfig()):
        with pytest.raises(FileNotFoundError, match="no finished result"):
            halo.loyal_halo(spark, tiny, run, recompute=False, out_dir=str(tmp_path))
    expected = fetch_sql_rows(
        tiny, "loyal_halo", f"FROM result WHERE {CATEGORY} = '{categories[0]}'"
    )
    assert_same_rows(
        halo.loyal_halo(
            spark, tiny, completed_run, recompute=False, out_dir=str(tmp_path)
        ),
        expected,
    )


def test_order_export_is_reused_only_when_complete(spark, tiny, tmp_path):
    export = halo.order_export_table(Location(spark, str(tmp_path)), HaloOptions())
    # Simulate partial output from an interrupted export.
    stale_partition = Path(export.location.path) / f"dt={END_DATE}" / "cover=1"
    stale_partition.mkdir(parents=True)
    (stale_partition / "part-0").write_text("\t".join("0123456789") + "\n")
    expected = fetch_sql_rows(tiny, "halo_order_export")
    assert_same_rows(
        halo.halo_order_export(spark, tiny, out_dir=str(tmp_path)), expected
    )
    assert_same_rows(
        halo.halo_order_export(spark, "no such warehouse", out_dir=str(tmp_path)),
        expected,
    )


def test_merged_categories_are_analysed_as_single_category(spark, small, tmp_path):
    siblings_query = f"SELECT {CATEGORY} FROM result WHERE cover LIKE '1316%' GROUP BY 1 ORDER BY count(*) DESC LIMIT 2"
    first, second = codes = tuple(
        code for (code,) in fetch_sql_rows(small, "halo_orders", siblings_query)
    )
    relabel_select = f"SELECT * REPLACE (if({CATEGORY} IN {codes}, '{first}-{second}', {CATEGORY}) AS {CATEGORY})"
    overrides = {
        table: f"{relabel_select} FROM {table}"
        for table in ("order_lines", "sku_snapshots")
    }
    merged_data_dir = copy_warehouse(small, tmp_path / "in", overrides)
    scopes_by_category = {row[3]: row for row in fetch_sql_rows(small, "scope_catalog")}
    level1, level2 = (
        "-".join(scopes_by_category[code][level] for code in codes) for level in (1, 2)
    )
    merged_query = f"""
        SELECT * REPLACE ('{level1}' AS item_first_cate_cd, '{level2}' AS item_second_cate_cd)
        FROM result WHERE {CATEGORY} = '{first}-{second}'"""

    out = Location(spark, str(tmp_path / "out"))
    report_df = halo.loyal_halo(
        spark,
        small,
        RunConfig(categories=codes, merge_categories=True),
        out_dir=out.path,
    )
    assert_same_rows(
        report_df, fetch_sql_rows(merged_data_dir, "loyal_halo", merged_query)
    )
    group_report_df = halo.loyal_halo_merged(
        spark, small, groups=(f"{first},{second}",), out_dir=out.path
    )
    assert_same_rows(
        group_report_df.drop("own_switching_prob"), report_df.drop("halo_cover_name")
    )
    assert_same_rows(
        halo.loyal_halo_files(out / "merged").read(END_DATE).drop("dt"), report_df
    )
    (scope,) = (
        scope_results.scope_files(out, "scope", ScopeConfig()).read(END_DATE).collect()
    )
    for column_index in (1, 2, 3, 6):
        assert scope[column_index] == "-".join(
            scopes_by_category[code][column_index] for code in codes
        )
