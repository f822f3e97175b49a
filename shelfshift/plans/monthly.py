"""Monthly pipelines from warehouse tables to published results. A restart skips completed stages.

The inputs are staged first. SKU switching, brand switching and the profit model then run concurrently,
followed by the two halo tables, the selection input and the publication of the switching results. An
assortment run also builds the decision tree and the assortment, and loads all results into catalog tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SKU
from shelfshift.concurrency import run_concurrently
from shelfshift.config import (
    AssortmentOptions,
    HaloOptions,
    ModelOptions,
    RunConfig,
    ScopeConfig,
    SwitchingOptions,
    TreeOptions,
)
from shelfshift.plans import profit, selection
from shelfshift.plans.extracts import stage_inputs, staging_folder
from shelfshift.plans.halo import (
    LoyalHalo,
    all_halo_table,
    loyal_halo_table,
    store_all_halo,
)
from shelfshift.plans.order_switching import OrderSwitching, read_switching
from shelfshift.plans.scope_results import (
    RESULT_SCHEMAS,
    scope_kind_folder,
    publish,
    read_published_rows,
    published_table,
    filter_by_scope_kind,
    scope_files,
)
from shelfshift.plans.stages import (
    Scopes,
    StageRunner,
    SubScopesFailed,
    isolate_failures,
)
from shelfshift.scratch import output_folder, scratch_folder, scratch_scope
from shelfshift.sources.catalog_tables import CatalogTable, Database
from shelfshift.sources.inputs import EXTRACT_TABLES, SHARED_EXTRACT, CategoryInputs
from shelfshift.sources.run_log import Outcome, RunLog
from shelfshift.sources.tables import DatedTable
from shelfshift.storage import Location

Action = Callable[[CategoryInputs], object]


def _fingerprint(*settings: object) -> str:
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:12]


def _get_unfinished_categories(outcomes: Iterable[Outcome]) -> list[str]:
    return sorted({code for outcome in outcomes for code in outcome.unfinished})


@dataclass(frozen=True)
class MonthlyRun:
    """All pipeline stages for one end date. Stages exchange results through files in ``out``, never in memory."""

    inputs: CategoryInputs
    out: Location
    kind: ScopeConfig = ScopeConfig()
    switching: SwitchingOptions = SwitchingOptions()
    halo: HaloOptions = HaloOptions()
    model: ModelOptions = ModelOptions()
    label: str = ""

    @cached_property
    def run_log(self) -> RunLog:
        """The run log, keyed by a hash of the settings. Changing any setting reruns every stage.

        A run on incomplete inputs uses a temporary log, so the next run starts from the beginning.
        """
        inputs = self.inputs
        if not inputs.is_complete:
            return RunLog(scratch_folder(inputs.spark, "log"))
        scope = (inputs.period, inputs.categories, inputs.merged)
        run_id = _fingerprint(
            scope, self.kind, self.switching, self.halo, self.model, self.label
        )
        return RunLog(self.out / "logs" / str(inputs.end_date) / f"run-{run_id}")

    @property
    def results(self) -> Location:
        return scope_kind_folder(self.out, self.kind)

    def run(self) -> list[str]:
        """Run the unfinished stages and return the categories that are still unfinished."""
        return _get_unfinished_categories(self.run_stages())

    def run_stages(self) -> list[Outcome]:
        """Run independent stages concurrently and return the halo, selection input and publish outcomes."""
        spark = self.inputs.spark
        out = self.out
        stage = self.stage
        by_sub_scope = self._by_sub_scope
        staging_outcome = stage(
            "stage_inputs",
            lambda inputs: stage_inputs(replace(inputs, staging=None), out),
        )
        fit_model = partial(stage, "profit_model", self._fit_model, staging_outcome)
        sku_outcome, brand_outcome, rate_outcome = run_concurrently(
            spark,
            [
                partial(
                    stage,
                    "order_switching_sku",
                    by_sub_scope(partial(self._switch, "sku")),
                    staging_outcome,
                ),
                partial(
                    stage,
                    "order_switching_brand",
                    by_sub_scope(partial(self._switch, "brand")),
                    staging_outcome,
                ),
                lambda: stage("profit_rate_predict", self._predict_rates, fit_model()),
            ],
        )
        self._mark_finished(
            sku_outcome,
            *(
                scope_files(out, result, self.kind)
                for result in ("items", *RESULT_SCHEMAS)
            ),
        )
        self._mark_finished(rate_outcome, profit.prediction_table(out, "profit_rate"))
        return run_concurrently(
            spark,
            [
                lambda: stage(
                    "all_halo",
                    self._all_halo,
                    stage("loyal_halo", self._loyal_halo, sku_outcome),
                ),
                partial(
                    stage,
                    "selection_input",
                    by_sub_scope(self._selection_input),
                    sku_outcome,
                    rate_outcome,
                ),
                partial(stage, "publish", self._publish, sku_outcome, brand_outcome),
            ],
        )

    def stage(self, name: str, action: Action, *upstream: Outcome) -> Outcome:
        """Run one stage on the staged inputs, skipping work that the run log records as complete."""

        def run_action(categories: Scopes) -> None:
            inputs = self._staged_inputs
            with scratch_scope(inputs.spark):
                action(
                    inputs
                    if categories is None
                    else replace(inputs, categories=categories)
                )

        return StageRunner(self.run_log, self._separable_categories).run(
            name, run_action, upstream
        )

    def insist(self, unfinished: list[str]) -> None:
        if unfinished:
            raise RuntimeError(
                f"categories {', '.join(unfinished)} are unfinished; see {self.run_log.location.path}"
            )

    def summary(self) -> DataFrame:
        """Return the row count, distinct item count and main metric total per result, category and subclass."""
        inputs = self.inputs
        is_level4 = self.kind.level == "lvl4"

        def select_metric(
            name_expr: str,
            df: DataFrame,
            item_col: str,
            value_expr: str,
            subclass_expr: str = "NULL",
        ) -> DataFrame:
            scope = [
                f"{name_expr} AS result_name",
                CATEGORY,
                f"string({subclass_expr if is_level4 else 'NULL'}) AS subclass",
            ]
            return df.selectExpr(
                *scope, "dt", f"{item_col} AS item", f"double({value_expr}) AS value"
            )

        pairs = read_published_rows(
            inputs, self.out, "switching_prob", self.kind, "item_type", "scope_desc"
        )
        pairs = pairs.withColumnRenamed("cid3", CATEGORY)
        self_switching_expr = "if(src_item_id = dst_item_id, switching_prob, 0)"
        candidates = inputs.stored(
            selection.selection_table(self.results, by_subclass=is_level4)
        )
        metric_dfs = [
            select_metric(
                "item_type || '_switching'",
                pairs,
                "src_item_id",
                self_switching_expr,
                "scope_desc",
            ),
            select_metric(
                "'loyal_halo'",
                inputs.stored(loyal_halo_table(self.results)),
                SKU,
                "halo_factor",
            ),
            select_metric(
                "'all_halo'",
                inputs.stored(all_halo_table(self.results)),
                SKU,
                "loyal_halo",
            ),
            select_metric(
                "'profit_rate'",
                inputs.stored(profit.prediction_table(self.out, "profit_rate")),
                SKU,
                "NULL",
            ),
            select_metric(
                "'selection_input'",
                candidates,
                SKU,
                "final_switching",
                selection.SUB_SCOPE,
            ),
        ]
        by_scope = reduce(DataFrame.unionByName, metric_dfs).groupBy(
            "result_name", CATEGORY, "subclass", "dt"
        )
        return by_scope.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("item").alias("item_count"),
            F.sum("value").alias("value_sum"),
        )

    def _mark_finished(self, outcome: Outcome, *tables: DatedTable) -> None:
        """Mark a completed stage's tables as finished so standalone jobs can use them, even if it ran in batches."""
        if not outcome.unfinished and self.inputs.is_complete:
            for table in tables:
                table.mark_finished(self.inputs.end_date, self.inputs.result_categories)

    @cached_property
    def _staged_inputs(self) -> CategoryInputs:
        return replace(self.inputs, staging=staging_folder(self.out)).vouching()

    @cached_property
    def _profit_model(self) -> profit.StoredModel:
        return profit.StoredModel(self.run_log.location / "_model", "profit_rate")

    def _separable_categories(self) -> list[str]:
        """Return the categories that can succeed or fail independently. Merged categories run as a single unit."""
        inputs = self.inputs
        if inputs.categories is not None:
            return [] if inputs.merged else list(inputs.categories)
        tables = [
            inputs.extract(name) for name in EXTRACT_TABLES if name != SHARED_EXTRACT
        ]
        tables.append(
            inputs.in_categories(
                inputs.warehouse.snapshot("sku_snapshots", self.halo.sku_date)
            )
        )
        codes = reduce(
            DataFrame.union, (table.select(CATEGORY) for table in tables)
        ).distinct()
        return sorted(code for (code,) in codes.collect())

    def _by_sub_scope(self, action: Action) -> Action:
        """At level 4, wrap ``action`` to isolate the failing subclasses once a failure is narrowed to one category."""

        def run_with_failure_isolation(inputs: CategoryInputs) -> None:
            def list_subclasses() -> list[str]:
                is_single_category = len(inputs.result_categories or ()) == 1
                names = (
                    inputs.subclass_members().select("subclass").distinct().collect()
                    if is_single_category
                    else []
                )
                return sorted(name for (name,) in names)

            if failures := isolate_failures(
                lambda subset: action(replace(inputs, subclasses=subset)),
                None,
                list_subclasses,
            ):
                raise SubScopesFailed(failures)

        return run_with_failure_isolation if self.kind.level == "lvl4" else action

    def _switch(self, item_type: str, inputs: CategoryInputs) -> None:
        OrderSwitching(
            inputs, replace(self.kind, item_type=item_type), self.switching
        ).run(self.out)

    def _fit_model(self, inputs: CategoryInputs) -> None:
        self._profit_model.prepare(inputs, self.out, self.model)

    def _predict_rates(self, inputs: CategoryInputs) -> None:
        self._profit_model.predict(inputs, self.out)

    def _loyal_halo(self, inputs: CategoryInputs) -> None:
        LoyalHalo(inputs, self.halo, self.out).run(self.kind, recompute=False)

    def _all_halo(self, inputs: CategoryInputs) -> None:
        store_all_halo(
            inputs, self.results, inputs.stored(loyal_halo_table(self.results))
        )

    def _selection_input(self, inputs: CategoryInputs) -> None:
        selection.build_selection_input(inputs, self.out, self.kind)

    def _publish(self, inputs: CategoryInputs) -> None:
        publish(self.out, inputs.end_date, inputs.result_categories)


@dataclass(frozen=True)
class AssortmentRun:
    """A level-3 monthly run followed by the decision tree, assortment and catalog load stages."""

    month: MonthlyRun
    database: Database
    tree: TreeOptions = TreeOptions()
    assortment: AssortmentOptions = AssortmentOptions()

    def run(self) -> list[str]:
        """Run the unfinished stages and return the categories that are still unfinished."""
        monthly_run = self.month
        settings_hash = _fingerprint(self.tree, self.assortment)
        halo_outcome, selection_outcome, publish_outcome = monthly_run.run_stages()
        decision_outcomes = run_concurrently(
            monthly_run.inputs.spark,
            [
                partial(
                    monthly_run.stage,
                    f"decision_tree-{settings_hash}",
                    self._grow_trees,
                    publish_outcome,
                ),
                partial(
                    monthly_run.stage,
                    f"assortment-{settings_hash}",
                    self._choose,
                    halo_outcome,
                    selection_outcome,
                ),
            ],
        )
        # Load partial results for unfinished categories; they are reloaded once complete.
        nonblocking_outcomes = (
            replace(outcome, usable=list(outcome.unfinished))
            for outcome in decision_outcomes
        )
        return _get_unfinished_categories(
            [
                monthly_run.stage(
                    f"load-{self.database.name}-{settings_hash}",
                    self._load,
                    *nonblocking_outcomes,
                )
            ]
        )

    def table(self, name: str) -> CatalogTable:
        source = self._sources[name]
        columns = (
            f"{SKU} bigint, predicted_selfswitching double"
            if name == "predicted"
            else source.columns
        )
        return CatalogTable(
            self.database, name, columns, CATEGORY if name.endswith("halo") else "cid3"
        )

    def summary(self) -> DataFrame:
        """Return the candidate count and catalog table row counts per category."""
        inputs = self.month.inputs

        def read_table(name: str) -> DataFrame:
            return self.table(name).read([inputs.end_date], inputs.result_categories)

        dfs_by_metric = {
            "scopes": filter_by_scope_kind(
                read_table("scope").drop(CATEGORY), read_table("scope"), self.month.kind
            ),
            "candidates": inputs.stored(self._sources["predicted"]),
            "switching_rows": filter_by_scope_kind(
                read_table("switching_prob"), read_table("scope"), self.month.kind
            ),
            **{
                f"{name}_rows": read_table(name)
                for name in ("loyal_halo", "all_halo", "predicted")
            },
            "tree_rows": read_table("cdt"),
            **{f"{name}_rows": read_table(name) for name in ("assortment", "impact")},
        }
        tagged_dfs = (
            df.withColumnRenamed(CATEGORY, "cid3").select(
                "cid3", "dt", F.lit(name).alias("counted")
            )
            for name, df in dfs_by_metric.items()
        )
        count_exprs = (
            F.count_if(F.col("counted") == name).alias(name) for name in dfs_by_metric
        )
        return (
            reduce(DataFrame.unionByName, tagged_dfs)
            .groupBy("cid3", "dt")
            .agg(*count_exprs)
            .drop("scopes")
        )

    @cached_property
    def _sources(self) -> dict[str, DatedTable]:
        """The source table for each catalog table, keyed by name."""
        out, results = self.month.out, self.month.results
        return {
            **{name: published_table(out, name) for name in RESULT_SCHEMAS},
            "loyal_halo": loyal_halo_table(results),
            "all_halo": all_halo_table(results),
            "predicted": selection.selection_table(results),
            "cdt": selection.tree_table(results),
            "assortment": selection.assortment_table(results),
            "impact": selection.impact_table(results),
        }

    def _grow_trees(self, inputs: CategoryInputs) -> None:
        out, kind = self.month.out, self.month.kind
        items, pairs = (
            read_switching(inputs, out, kind, result)
            for result in ("items", "spendswitch")
        )
        selection.build_trees(inputs, self.month.results, items, pairs, self.tree)

    def _choose(self, inputs: CategoryInputs) -> None:
        selection.build_assortment(
            inputs, self.month.out, self.month.kind, self.assortment
        )

    def _load(self, inputs: CategoryInputs) -> None:
        def load_table(name: str, source: DatedTable) -> None:
            table = self.table(name)
            df = inputs.stored(source)
            if name == "predicted":
                df = df.filter("predicted_selfswitching IS NOT NULL")
            table.write(
                df.withColumnRenamed(source.by[0], table.category),
                inputs.end_date,
                rebalance=False,
            )

        run_concurrently(
            inputs.spark,
            (partial(load_table, *source) for source in self._sources.items()),
        )


def _run_month(monthly_run: MonthlyRun, strict: bool) -> DataFrame:
    unfinished = monthly_run.run()
    if strict:
        monthly_run.insist(unfinished)
    return monthly_run.summary()


def monthly_category_run(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    level: str = "lvl3",
    seller: str = "all",
    switching: SwitchingOptions = SwitchingOptions(),
    halo: HaloOptions = HaloOptions(),
    model: ModelOptions = ModelOptions(),
    label: str = "",
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Run or resume all stages for a month, and return row and item counts per job and category.

    Repeating a completed run is a no-op. Pass a new ``label`` to force a rerun.
    Failed categories are logged; with ``strict``, an error is also raised after all other categories finish.
    """
    inputs = CategoryInputs.of(spark, data_dir, run)
    kind = ScopeConfig(seller, level)
    summary = _run_month(
        MonthlyRun(
            inputs, output_folder(spark, out_dir), kind, switching, halo, model, label
        ),
        strict,
    )
    job_names = {
        "sku_switching": "order_switching_sku",
        "brand_switching": "order_switching_brand",
        "profit_rate": "profit_rate_predict",
    }
    by_job = summary.replace(job_names, subset=["result_name"]).groupBy(
        "result_name", CATEGORY, "dt"
    )
    return by_job.agg(
        F.sum("row_count").alias("row_count"), F.sum("item_count").alias("item_count")
    )


def monthly_level4_run(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    level: str = "lvl4",
    seller: str = "self",
    switching: SwitchingOptions = SwitchingOptions(),
    halo: HaloOptions = HaloOptions(),
    model: ModelOptions = ModelOptions(),
    label: str = "",
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the monthly pipeline with switching and selection input per subclass, and summarize the results for each.

    A failed subclass is logged and retried on restart; its category continues with the remaining subclasses.
    """
    inputs = CategoryInputs.of(spark, data_dir, run)
    kind = ScopeConfig(seller, level)
    return _run_month(
        MonthlyRun(
            inputs, output_folder(spark, out_dir), kind, switching, halo, model, label
        ),
        strict,
    )


def monthly_assortment_run(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    database: str | None = None,
    switching: SwitchingOptions = SwitchingOptions(),
    halo: HaloOptions = HaloOptions(),
    model: ModelOptions = ModelOptions(),
    tree: TreeOptions = TreeOptions(),
    assortment: AssortmentOptions = AssortmentOptions(),
    label: str = "",
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the monthly pipeline, build decision trees and assortments, and publish all results as catalog tables.

    Returns those tables' row counts per category. If ``database`` does not exist, it is created in ``out_dir``.
    """
    inputs = CategoryInputs.of(spark, data_dir, run)
    out = output_folder(spark, out_dir)
    monthly_run = MonthlyRun(inputs, out, ScopeConfig(), switching, halo, model, label)
    assortment_run = AssortmentRun(
        monthly_run, Database.open(out, database), tree, assortment
    )
    unfinished = assortment_run.run()
    if strict:
        monthly_run.insist(unfinished)
    return assortment_run.summary()
