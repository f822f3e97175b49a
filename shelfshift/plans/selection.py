"""Jobs that build the selection input table and run assortment selection."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SELF_SITE, SKU
from shelfshift.concurrency import run_concurrently
from shelfshift.config import (
    AssortmentOptions,
    HaloOptions,
    ModelOptions,
    RunConfig,
    ScopeConfig,
    TreeOptions,
)
from shelfshift.operators import assortment, candidates, ledger, switching
from shelfshift.operators.attributes import get_attribute_names
from shelfshift.operators.candidates import (
    ATTRIBUTE_COLUMNS,
    CANDIDATE_KEY,
    MARGIN_COLUMNS,
    SALES_COLUMNS,
    SWITCHING_COLUMNS,
)
from shelfshift.operators.decision_tree import decision_tree
from shelfshift.plans.halo import LoyalHalo, loyal_halo_table
from shelfshift.plans.order_switching import (
    OrderSwitching,
    read_self_switching,
    read_switching,
)
from shelfshift.plans.profit import predict, prediction_table
from shelfshift.plans.scope_results import scope_kind_folder
from shelfshift.scratch import materialize, output_folder
from shelfshift.sources.formats import PLAIN_TEXT_WITH_HEADER
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.sources.tables import DatedTable
from shelfshift.sources.wide_text import format_wide_text, wide_text_table
from shelfshift.storage import Location

_SELECTION_SCHEMA = """
    item_sku_id bigint, web_id int, sku_name string,
    average_net_sales double, total_net_sales double, first_day_of_sale date,
    predicted_average_net_sales double,
    brand string, subclass string, origin string, packing string, net_weight double,
    selfswitching double, predicted_selfswitching double, final_switching double,
    rate_source string, profit_rate double, average_net_margin double, total_net_margin double"""

# The subclass a candidate is analysed under in level-4 mode. Its ``subclass`` attribute may be blank.
SUB_SCOPE = "sub_scope"


def _get_scope_columns(by_subclass: bool) -> tuple[str, ...]:
    return (CATEGORY, SUB_SCOPE) if by_subclass else (CATEGORY,)


def selection_table(out: Location, by_subclass: bool = False) -> DatedTable:
    return DatedTable(
        out / "selection_input", _SELECTION_SCHEMA, _get_scope_columns(by_subclass)
    )


def site_rate_files(out: Location, by_subclass: bool = False) -> DatedTable:
    schema = "web_id int, rated_skus bigint, mean_profit_rate double"
    return DatedTable(
        out / "reports" / "site_profit_rates",
        schema,
        _get_scope_columns(by_subclass),
        PLAIN_TEXT_WITH_HEADER,
    )


def tree_table(out: Location) -> DatedTable:
    schema = """
        node_id bigint, parent_id bigint, depth int, attr_name string, attr_value string,
        sku_count bigint, sale_amount double, split_attr string, stay_share double, chance_share double"""
    return DatedTable(out / "decision_tree", schema, by=(CATEGORY,))


def assortment_table(out: Location) -> DatedTable:
    schema = """
        item_sku_id bigint, web_id int, subclass string, total_net_sales double, utility double,
        decision string, sales_impact double, margin_impact double"""
    return DatedTable(out / "assortment", schema, by=(CATEGORY,))


def impact_table(out: Location) -> DatedTable:
    schema = """
        kept_skus bigint, added_skus bigint, dropped_skus bigint,
        current_sales double, sales_impact double, margin_impact double"""
    return DatedTable(out / "assortment_impact", schema, by=(CATEGORY,))


def _load_eligible_candidates(inputs: CategoryInputs) -> DataFrame:
    return candidates.select_eligible_candidates(
        inputs.current_candidates(), inputs.extract("skus")
    )


def _with_estimates(skus: DataFrame, inputs: CategoryInputs) -> DataFrame:
    return candidates.with_estimates(skus, inputs.estimates(), inputs.period.start)


def build_selection_input(
    inputs: CategoryInputs,
    out: Location,
    kind: ScopeConfig,
    subclass: str | None = None,
) -> DataFrame:
    """Build, write and return the selection input from the switching and profit results in ``out``.

    At level 4, the input is built per subclass, or only for ``subclass`` if given.
    """
    by_subclass = kind.level == "lvl4" or subclass is not None
    scope_cols = _get_scope_columns(by_subclass)
    results_dir = scope_kind_folder(
        out, replace(kind, level="lvl4") if by_subclass else kind
    )
    inputs = inputs if subclass is None else replace(inputs, subclasses=(subclass,))
    df = _load_eligible_candidates(inputs)
    if by_subclass:
        df = df.join(
            inputs.subclass_members().withColumnRenamed("subclass", SUB_SCOPE),
            CANDIDATE_KEY,
        )
    rates = inputs.earlier_result(prediction_table(out, "profit_rate"))
    rates = rates.withColumn(
        "rate_source", F.expr("nvl2(observed_rate, 'observed', 'predicted')")
    )
    df = candidates.with_margins(
        _with_estimates(candidates.with_rates(df, rates, scope_cols), inputs)
    )
    df = candidates.with_switching(df, read_self_switching(inputs, out, kind))
    df = candidates.with_attributes(df, inputs.extract("attributes"))
    value_cols = [
        *SALES_COLUMNS,
        *ATTRIBUTE_COLUMNS,
        *SWITCHING_COLUMNS,
        "rate_source",
        *MARGIN_COLUMNS,
    ]
    df = df.select(*scope_cols, SKU, "web_id", "sku_name", *value_cols, "attributes")
    df = materialize(df, "selection", compact=True)

    report = format_wide_text(
        df, get_attribute_names(inputs.extract("attributes")), scope_cols
    )
    write_tasks = [
        partial(
            inputs.store,
            wide_text_table(results_dir / "reports" / "selection_input", scope_cols),
            report,
        ),
        partial(inputs.store, selection_table(results_dir, by_subclass), df),
        partial(
            inputs.store,
            site_rate_files(results_dir, by_subclass),
            candidates.compute_site_mean_rates(df, scope_cols),
        ),
    ]
    run_concurrently(inputs.spark, write_tasks)
    return df.drop("attributes", SUB_SCOPE)


def build_trees(
    inputs: CategoryInputs,
    out: Location,
    items: DataFrame,
    pairs: DataFrame,
    options: TreeOptions,
) -> DataFrame:
    """Build, write and return decision trees from the SKU switching items and adjusted pairs."""
    skus = items.withColumnRenamed("item_id", SKU)
    enriched_skus = skus.join(
        candidates.get_latest_attributes(inputs.extract("attributes")),
        CANDIDATE_KEY,
        "left",
    )
    nodes = materialize(decision_tree(enriched_skus, pairs, options), "tree")
    inputs.store(tree_table(out), nodes)
    return nodes


def build_assortment(
    inputs: CategoryInputs, out: Location, kind: ScopeConfig, options: AssortmentOptions
) -> DataFrame:
    """Select the assortment from the stored selection input, halo and switching results.

    Writes the decisions and their impact, and returns the decisions.
    """
    results_dir = scope_kind_folder(out, kind)
    df = inputs.earlier_result(selection_table(results_dir))
    df = df.select(
        *CANDIDATE_KEY, "web_id", "subclass", *SWITCHING_COLUMNS, "profit_rate"
    )
    df = candidates.with_known_sales(df, inputs.estimates(), inputs.extract("orders"))
    df = candidates.with_halo(df, inputs.stored(loyal_halo_table(results_dir)))
    df = assortment.impute_missing_metrics(materialize(df, "candidates", compact=True))
    decisions = materialize(
        assortment.choose_assortment(df, read_switching(inputs, out, kind), options),
        "chosen",
    )
    outputs = {
        assortment_table(results_dir): decisions,
        impact_table(results_dir): assortment.assortment_impact(decisions),
    }
    run_concurrently(
        inputs.spark, (partial(inputs.store, *output) for output in outputs.items())
    )
    return decisions


def selection_input(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    subclass: str | None = None,
    model: ModelOptions = ModelOptions(),
    recompute: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Return sales, attributes, switching and margin per candidate SKU, optionally for one level-4 subclass.

    If ``recompute`` is false, reuse the switching and profit results in ``out_dir``.
    """
    inputs = CategoryInputs.of(spark, data_dir, run)
    out = output_folder(spark, out_dir)
    kind = ScopeConfig(level="lvl3" if subclass is None else "lvl4")
    if recompute:
        run_switching = partial(OrderSwitching(inputs, kind).run, out)
        run_concurrently(
            spark, [run_switching, partial(predict, inputs, out, "profit_rate", model)]
        )
    return build_selection_input(
        inputs.vouching() if recompute else inputs, out, kind, subclass
    )


def candidate_base(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the SKUs eligible for selection: the retailer's active SKUs and all competitor SKUs."""
    return _load_eligible_candidates(CategoryInputs.of(spark, data_dir, run))


def candidate_sales_summary(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return each candidate SKU's estimated sales, falling back to orders. Unknown sales are null, not zero."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    return candidates.with_known_sales(
        _load_eligible_candidates(inputs).drop("sku_name"),
        inputs.estimates(),
        inputs.extract("orders"),
    )


def candidate_attributes(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return each candidate SKU's latest brand, subclass, origin, packing and net weight."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    enriched_skus = candidates.with_attributes(
        _load_eligible_candidates(inputs), inputs.extract("attributes")
    )
    return enriched_skus.select(*CANDIDATE_KEY, *ATTRIBUTE_COLUMNS)


def candidate_switching(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return each candidate SKU's loyalty weight measured from orders, falling back to the supplied forecast."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    self_switching = switching.self_switching(OrderSwitching(inputs).probabilities())
    enriched_skus = candidates.with_switching(
        _with_estimates(_load_eligible_candidates(inputs), inputs), self_switching
    )
    return enriched_skus.select(*CANDIDATE_KEY, *SWITCHING_COLUMNS)


def candidate_margin(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute candidate sales and margins without a model, imputing missing profit rates with the site mean."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    observed = ledger.observed_profit(inputs.extract("profit")).filter(
        "profit_rate IS NOT NULL"
    )
    skus_with_rates = candidates.with_rates(
        _load_eligible_candidates(inputs),
        observed.withColumn("rate_source", F.lit("observed")),
    )
    margins = candidates.with_margins(_with_estimates(skus_with_rates, inputs))
    is_observed = "rate_source = 'observed' AS is_observed"
    return margins.selectExpr(
        *CANDIDATE_KEY, "web_id", *SALES_COLUMNS, is_observed, *MARGIN_COLUMNS
    )


def sku_margin_rate(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute each candidate SKU's sales-weighted margin rate, falling back to the category rate."""
    inputs = CategoryInputs.of(spark, data_dir, run)
    return ledger.compute_margin_rates(
        _load_eligible_candidates(inputs), inputs.extract("profit")
    )


def delisting_loss(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
) -> DataFrame:
    """Estimate the sales at risk from delisting each self-operated candidate SKU while keeping all others."""
    analysis = LoyalHalo(CategoryInputs.of(spark, data_dir, run), options)
    inputs = analysis.inputs
    self_switching = analysis.fresh_self_switching()
    self_operated = _load_eligible_candidates(inputs).filter(
        F.col("web_id") == SELF_SITE
    )
    self_operated = candidates.with_switching(
        _with_estimates(self_operated, inputs), self_switching
    )
    losses = candidates.with_delisting_loss(
        candidates.with_halo(self_operated, analysis.report(self_switching))
    )
    return losses.select(
        *CANDIDATE_KEY,
        "total_net_sales",
        "final_switching",
        "halo_factor",
        "direct_loss",
        "total_loss",
    )


def consumer_decision_tree(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: TreeOptions = TreeOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Build a tree per category, splitting on the attributes that customers are least willing to switch across.

    Only SKUs that sell steadily enough to measure switching are included.
    """
    analysis = OrderSwitching(CategoryInputs.of(spark, data_dir, run))
    return build_trees(
        analysis.inputs,
        output_folder(spark, out_dir),
        analysis.items,
        analysis.adjusted,
        options,
    )


def assortment_selection(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: AssortmentOptions = AssortmentOptions(),
    model: ModelOptions = ModelOptions(),
    halo: HaloOptions = HaloOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Select the SKUs to keep, add or drop in each category, and estimate the sales and margin impact.

    Writes the decisions and their per-category totals, and returns the decisions.
    """
    inputs = CategoryInputs.of(spark, data_dir, run)
    out = output_folder(spark, out_dir)
    kind = ScopeConfig()
    upstream_tasks = [
        partial(LoyalHalo(inputs, halo, out).run, kind),
        partial(predict, inputs, out, "profit_rate", model),
    ]
    run_concurrently(spark, upstream_tasks)
    build_selection_input(inputs.vouching(), out, kind)
    return build_assortment(inputs.vouching(), out, kind, options)


def assortment_impact(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: AssortmentOptions = AssortmentOptions(),
    model: ModelOptions = ModelOptions(),
    halo: HaloOptions = HaloOptions(),
    recompute: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Return per-category counts of kept, added and dropped SKUs, with the change in sales and margin.

    If ``recompute`` is false, report on the selection already stored in ``out_dir``.
    """
    out = output_folder(spark, out_dir)
    if recompute:
        return assortment.assortment_impact(
            assortment_selection(spark, data_dir, run, options, model, halo, out.path)
        )
    impact_df = CategoryInputs.of(spark, data_dir, run).earlier_result(
        impact_table(out)
    )
    return impact_df.select(CATEGORY, *impact_df.drop(CATEGORY, "dt").columns)
