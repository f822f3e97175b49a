"""Loyal-customer halo factors for self-operated SKUs, and the intermediate customer reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import (
    CATEGORY,
    CATEGORY_LEVELS,
    FIRST_CATEGORY,
    FMCG_CATEGORIES,
    MERGED_CATEGORY,
    SECOND_CATEGORY,
    SKU,
)
from shelfshift.concurrency import run_concurrently
from shelfshift.config import (
    REPORT_DATE,
    HaloOptions,
    DateRange,
    RunConfig,
    ScopeConfig,
    require,
)
from shelfshift.functions.numbers import from_cents
from shelfshift.functions.text import repair_nul
from shelfshift.operators import catalog, customers, halo, switching
from shelfshift.operators.joins import ROWS_PER_GROUP, skew_join, split_by_group_size
from shelfshift.plans.order_switching import (
    SELF_OPERATED_SUBCLASS_KIND,
    OrderSwitching,
    read_self_switching,
)
from shelfshift.plans.scope_results import scope_kind_folder
from shelfshift.scratch import materialize, output_folder
from shelfshift.sources.formats import TEXT, TsvFormat
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.sources.tables import DatedTable
from shelfshift.storage import Location

_EXPORT_SCHEMA = """
    user_id string, parent_sale_ord_id bigint, item_sku_id bigint, sale_ord_id bigint, sale_day date,
    sale_qtty double, after_prefr_amount double,
    item_first_cate_cd string, item_second_cate_cd string, item_third_cate_cd string"""

_REPORT_SCHEMA = """
    halo_cover_cd string, halo_cover_name string, item_sku_id bigint, halo_factor double, alpha double,
    focus_user_num bigint, focus_user_total_sales double, avg_focus_user_sales double,
    primary_user_num bigint, primary_user_total_sales double, avg_primary_user_sales double,
    other_user_num bigint, other_user_total_sales double, avg_other_user_sales double,
    sku_total_sales double, item_first_cate_cd string, item_second_cate_cd string"""


def order_export_table(out: Location, options: HaloOptions) -> DatedTable:
    """Return the text export table for a year of orders. Options that affect its content are encoded in its path."""
    location = (
        out / "halo_orders" / f"skus-{options.sku_date}-days-{options.lookback_days}"
    )
    tsv_format = TsvFormat(repair=True, compression="gzip")
    return DatedTable(
        location, _EXPORT_SCHEMA, by=("cover",), format=tsv_format, rebalanced=False
    )


def loyal_halo_table(out: Location) -> DatedTable:
    return DatedTable(out / "loyal_halo", _REPORT_SCHEMA, by=(CATEGORY,))


def loyal_halo_files(out: Location) -> DatedTable:
    return DatedTable(
        out / "reports" / "loyal_halo", _REPORT_SCHEMA, by=(CATEGORY,), format=TEXT
    )


def all_halo_table(out: Location) -> DatedTable:
    factor_fields = ", ".join(
        f"{name} double" for name in ("loyal_halo", *halo.EXTERNAL_FACTORS)
    )
    schema = f"{SKU} bigint, {factor_fields}, {FIRST_CATEGORY} string, {SECOND_CATEGORY} string"
    return DatedTable(out / "all_halo", schema, by=(CATEGORY,))


def _aggregate_sku_spend(lines: DataFrame) -> DataFrame:
    return customers.sum_sku_spend(customers.deduplicate_order_lines(lines))


@dataclass(frozen=True)
class LoyalHalo:
    """Loyal-customer halo pipeline. Customers are ranked over entire covers, regardless of the category filter.

    Attributes:
        out: Output location for the results and the order export shared by all runs with the same end date.
            Reports that write nothing omit it and read the same order lines directly from the warehouse.
    """

    inputs: CategoryInputs
    options: HaloOptions = HaloOptions()
    out: Location | None = None

    def _snapshot(self) -> DataFrame:
        return self.inputs.warehouse.snapshot("sku_snapshots", self.options.sku_date)

    @property
    def _year(self) -> DateRange:
        return DateRange.through(self.inputs.end_date, self.options.lookback_days + 1)

    def _warehouse_lines(self) -> DataFrame:
        return customers.prepare_self_operated_lines(
            self.inputs.warehouse.table("order_lines"), self._snapshot(), self._year
        )

    def _repaired_lines(
        self, prepared_lines: DataFrame | None, covers: list[str] | None
    ) -> DataFrame:
        if prepared_lines is not None:
            return customers.with_repaired_text(
                prepared_lines
                if covers is None
                else prepared_lines.filter(F.col("cover").isin(covers))
            )
        export_table = order_export_table(self.out, self.options)
        end_date = self.inputs.end_date
        if not export_table.is_finished(end_date):
            has_snapshot = self.inputs.warehouse.has_snapshot(
                "sku_snapshots", self.options.sku_date
            )
            (export_table.replace if has_snapshot else export_table.write)(
                self._warehouse_lines(), end_date
            )
        lines = export_table.read(end_date, covers)
        return lines.select(
            repair_nul(F.col("cover")).alias("cover"),
            *lines.drop("dt", "cover").columns,
        )

    def lines(self) -> DataFrame:
        """Return the year's order lines for the covers that contain the run's categories."""
        return self._in_covers(self._warehouse_lines() if self.out is None else None)

    @cached_property
    def _covers(self) -> dict[str, str]:
        """Mapping from level-1 code to cover for the run's categories."""
        skus = self.inputs.in_categories(self._snapshot()).filter(
            F.col(FIRST_CATEGORY).isNotNull()
        )
        return dict(skus.select(FIRST_CATEGORY, customers.cover()).distinct().collect())

    def _in_covers(self, prepared_lines: DataFrame | None) -> DataFrame:
        """Filter the output of ``prepare_self_operated_lines`` to the run's covers, reading the export if it is None."""
        inputs = self.inputs
        if inputs.categories is None:
            return self._repaired_lines(prepared_lines, None)
        covers = self._covers
        lines = self._repaired_lines(prepared_lines, sorted(set(covers.values())))
        if not inputs.merged:
            return lines
        if not set(covers) <= set(FMCG_CATEGORIES):
            # Merged categories need a single cover, so combine their level-1 categories into one.
            lines = lines.filter(F.col(FIRST_CATEGORY).isin(list(covers)))
            lines = lines.withColumn("cover", F.lit("_".join(sorted(covers))))
        return catalog.merge_categories(lines, inputs.categories)

    def _in_categories(self, rows: DataFrame) -> DataFrame:
        categories = self.inputs.result_categories
        return rows.filter(
            F.col(CATEGORY).isNotNull()
            if categories is None
            else F.col(CATEGORY).isin(list(categories))
        )

    def orders(self) -> DataFrame:
        return customers.deduplicate_order_lines(self.lines())

    @cached_property
    def spend(self) -> DataFrame:
        """Spend per customer and SKU, with customer totals. Each non-skewed customer's rows stay in one partition."""
        regular_spend, skewed_spend = (
            self._warehouse_spend() if self.out is None else self._exported_spend()
        )
        spend = customers.with_customer_totals(
            regular_spend, self._analysed_category(), together=True
        )
        if skewed_spend is not None:
            spend = spend.unionByName(
                customers.with_customer_totals(skewed_spend, self._analysed_category())
            )
        return materialize(spend, "spend", compact=True)

    def _exported_spend(self) -> tuple[DataFrame, DataFrame | None]:
        """Return regular and skewed customers' spend from the export, shuffling regular lines directly by customer."""
        regular_lines, skewed_lines = split_by_group_size(
            self.lines(), ["user_id"], ROWS_PER_GROUP
        )
        return _aggregate_sku_spend(regular_lines.repartition("user_id")), (
            None if skewed_lines is None else _aggregate_sku_spend(skewed_lines)
        )

    def _warehouse_spend(self) -> tuple[DataFrame, DataFrame | None]:
        """Return regular and skewed customers' spend from the warehouse.

        Lines are aggregated in the SKU join stage, so only the aggregates are shuffled afterwards.
        """

        def aggregate_spend(lines: DataFrame, *, colocate: bool = False) -> DataFrame:
            prepared_lines = customers.prepare_self_operated_lines(
                lines, self._snapshot(), self._year, together=colocate
            )
            return _aggregate_sku_spend(self._in_covers(prepared_lines))

        sales = customers.filter_self_operated_sales(
            self.inputs.warehouse.table("order_lines"), self._year
        )
        sales = sales.withColumn("user_id", repair_nul(F.col("user_id")))
        regular_lines, skewed_user_lines = split_by_group_size(
            sales, ["user_id"], ROWS_PER_GROUP, screened=True
        )
        regular_lines, skewed_sku_lines = split_by_group_size(
            regular_lines, [SKU], ROWS_PER_GROUP, screened=True
        )
        spend = aggregate_spend(regular_lines, colocate=True)
        if skewed_sku_lines is not None:
            spend = spend.unionByName(aggregate_spend(skewed_sku_lines))
        # Sort by category and SKU so that repeated codes compress better in the shuffle.
        spend = spend.sortWithinPartitions(CATEGORY, SKU).repartition("user_id")
        return spend, (
            None if skewed_user_lines is None else aggregate_spend(skewed_user_lines)
        )

    def _analysed_category(self) -> Column:
        """Return a grouping key shared by the rows of a cover that ``_in_categories`` assigns the same code."""
        return F.col(CATEGORY)

    def ranking(self) -> DataFrame:
        return customers.rank_customers_by_spend(
            customers.sum_customer_spend(self.spend), self.options.primary_share
        )

    @cached_property
    def _marked_spend(self) -> DataFrame:
        return customers.with_primary_flag(
            self._in_categories(self.spend), self.ranking()
        )

    def category_spend(self, level: str = CATEGORY) -> DataFrame:
        return customers.category_spend(self._marked_spend, level)

    def classes(self, level: str) -> DataFrame:
        spend = materialize(self.category_spend(level), "category-spend")
        return customers.classify_all_customers(
            spend, self.options.focus_share, level
        ).withColumns(
            {
                "level3_net_sales": from_cents("category_cents"),
                "total_net_sales": from_cents("total_cents"),
                "category_share": F.try_divide("category_cents", "total_cents"),
            }
        )

    def sibling_classes(self) -> DataFrame:
        sibling_groups = customers.group_sibling_categories(
            self._in_categories(self.spend)
        )
        return skew_join(
            self.classes(SECOND_CATEGORY), sibling_groups, ["cover", SECOND_CATEGORY]
        )

    def primary_sku_stats(self) -> DataFrame:
        orders = materialize(self.orders(), "orders")
        totals = customers.sum_customer_spend(customers.sum_sku_spend(orders))
        primary_customers = customers.rank_customers_by_spend(
            totals, self.options.primary_share
        ).filter("is_primary")
        return customers.compute_sku_order_stats(
            self._in_categories(orders), primary_customers
        )

    @cached_property
    def classed_spend(self) -> DataFrame:
        classes = customers.classify_primary_customers(
            self.category_spend(), self.options.focus_share
        )
        return halo.classed_spend(self._marked_spend, classes)

    @cached_property
    def class_sales(self) -> DataFrame:
        sales = halo.class_sales(self.classed_spend, self.options.missing_class_as_zero)
        return materialize(sales, "class-sales")

    def fresh_self_switching(self) -> DataFrame:
        """Compute SKU self-switching concurrently with customer classification, without writing its output files."""
        steps = [OrderSwitching(self.inputs).probabilities, lambda: self.class_sales]
        return switching.self_switching(run_concurrently(self.inputs.spark, steps)[0])

    def expected_loss(self, self_switching: DataFrame) -> DataFrame:
        weights = materialize(
            halo.compute_loss_weights(self.class_sales, self_switching), "weights"
        )
        return halo.expected_loss(self.classed_spend, weights)

    def report(self, self_switching: DataFrame) -> DataFrame:
        report = halo.compute_halo_factors(
            self.class_sales, self.expected_loss(self_switching)
        ).select(
            F.col("cover").alias("halo_cover_cd"),
            customers.cover_name().alias("halo_cover_name"),
            SKU,
            "halo_factor",
            "alpha",
            *halo.CLASS_COLUMNS,
            "sku_total_sales",
            *CATEGORY_LEVELS,
        )
        return (
            catalog.with_tree_parents(report, self.inputs.tree())
            if self.inputs.merged
            else report
        )

    def store(self, report: DataFrame, folder: Location) -> None:
        targets = (loyal_halo_table(folder), loyal_halo_files(folder))
        end_date = self.inputs.end_date
        run_concurrently(
            self.inputs.spark,
            (partial(target.write, report, end_date) for target in targets),
        )

    def run(self, kind: ScopeConfig, recompute: bool = True) -> DataFrame:
        """Write and return the halo report, using the order switching results for the scope config ``kind``.

        With ``recompute``, order switching runs concurrently with customer classification. Otherwise its
        results must already exist.
        """
        if recompute:
            steps = [
                partial(OrderSwitching(self.inputs, kind).run, self.out),
                lambda: self.class_sales,
            ]
            run_concurrently(self.inputs.spark, steps)
        inputs = self.inputs.vouching() if recompute else self.inputs
        report = materialize(
            self.report(read_self_switching(inputs, self.out, kind)), "halo"
        )
        self.store(report, scope_kind_folder(self.out, kind))
        return report


@dataclass(frozen=True)
class MergedHalo(LoyalHalo):
    """Halo pipeline for multiple category groups in one run, treating each group as a single category.

    A scope is a group within one cover. The scope ID replaces the category code during the halo computation.

    Attributes:
        groups: Disjoint lists of level-3 codes. By default, sold categories are grouped by cover and level-2 code.
    """

    groups: Sequence[Sequence[str]] | None = None

    @cached_property
    def _members(self) -> DataFrame:
        if self.groups is None:
            return materialize(
                catalog.explode_group_members(
                    customers.group_sibling_categories(self.spend)
                ),
                "members",
            )
        return catalog.create_group_members(self.inputs.spark, self.groups)

    @cached_property
    def _scopes(self) -> DataFrame:
        """Lookup of ``scope`` and merged code, keyed by cover and the category code that determines a SKU's group."""
        if self.groups is None:
            group_lookup = customers.group_sibling_categories(self.spend).drop(
                "members"
            )
            group_col = SECOND_CATEGORY
        else:
            sold_categories = self.spend.select("cover", CATEGORY).distinct()
            group_lookup = sold_categories.join(self._members.drop("at"), CATEGORY)
            group_col = MERGED_CATEGORY
        return materialize(
            group_lookup.withColumn("scope", F.to_json(F.array("cover", group_col))),
            "scopes",
        )

    def _analysed_category(self) -> Column:
        if self.groups is None:
            return F.when(F.col(CATEGORY).isNotNull(), F.col(SECOND_CATEGORY))
        return F.coalesce(
            *(
                F.when(F.col(CATEGORY).isin(*group), catalog.merged_code(group))
                for group in self.groups
            )
        )

    def _in_categories(self, rows: DataFrame) -> DataFrame:
        join_keys = self._scopes.drop("scope", MERGED_CATEGORY).columns
        scoped_rows = skew_join(super()._in_categories(rows), self._scopes, join_keys)
        return scoped_rows.withColumn(CATEGORY, F.col("scope")).select(*rows.columns)

    def run_merged(self) -> DataFrame:
        """Write each group's switching and halo results under ``merged``, and return the halo with ``own_switching_prob``."""
        folder = self.out / "merged"
        grouped_inputs = replace(self.inputs, groups=self._members)
        run_concurrently(
            grouped_inputs.spark,
            [
                partial(OrderSwitching(grouped_inputs).run, folder),
                lambda: self.class_sales,
            ],
        )
        group_self_switching = read_self_switching(
            grouped_inputs.vouching(), folder, ScopeConfig()
        )
        scope_lookup = self._scopes.select(
            MERGED_CATEGORY, F.col("scope").alias(CATEGORY)
        ).distinct()
        self_switching = skew_join(
            group_self_switching.withColumnRenamed(CATEGORY, MERGED_CATEGORY),
            scope_lookup,
            [MERGED_CATEGORY],
        )
        self_switching = materialize(
            self_switching.drop(MERGED_CATEGORY), "self-switching"
        )

        report = skew_join(
            self.report(self_switching).join(self_switching, [SKU, CATEGORY], "left"),
            scope_lookup,
            [CATEGORY],
        )
        report = report.withColumn(CATEGORY, F.col(MERGED_CATEGORY))
        report = materialize(
            catalog.with_tree_parents(report, grouped_inputs.tree()), "halo"
        )
        self.store(report, folder)
        return report.withColumnRenamed("selfswitching", "own_switching_prob")


def store_all_halo(
    inputs: CategoryInputs, out: Location, report: DataFrame
) -> DataFrame:
    factors = halo.combine_halo_factors(report, inputs.estimates())
    all_halo_table(out).write(factors, inputs.end_date)
    return factors


def _create_job_analysis(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig,
    options: HaloOptions,
    out_dir: str | None,
) -> LoyalHalo:
    return LoyalHalo(
        CategoryInputs.of(spark, data_dir, run), options, output_folder(spark, out_dir)
    )


def _create_report_analysis(
    spark: SparkSession, data_dir: str, run: RunConfig, options: HaloOptions
) -> LoyalHalo:
    return LoyalHalo(CategoryInputs.of(spark, data_dir, run), options)


def loyal_halo(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
    recompute: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the factor by which loyal customers amplify the loss from delisting each self-operated SKU.

    If ``recompute`` is false, the existing switching results in ``out_dir`` are reused.
    """
    return _create_job_analysis(spark, data_dir, run, options, out_dir).run(
        ScopeConfig(), recompute
    )


def loyal_halo_level4(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
    recompute: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute halo factors with switching restricted to each SKU's subclass."""
    report = _create_job_analysis(spark, data_dir, run, options, out_dir).run(
        SELF_OPERATED_SUBCLASS_KIND, recompute
    )
    return report.select(SKU, CATEGORY, "alpha", "halo_factor")


def loyal_halo_merged(
    spark: SparkSession,
    data_dir: str,
    end_date: date = REPORT_DATE,
    groups: tuple[str, ...] | None = None,
    options: HaloOptions = HaloOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Compute switching and halo factors for groups of categories between which customers may switch.

    Each entry in ``groups`` is a comma-separated list of level-3 codes. By default, sibling categories (sold
    under the same cover and level-2 code) form a group. Every category level is labelled with the members' codes.
    """
    parsed_groups = None if groups is None else [group.split(",") for group in groups]
    codes = [code for group in parsed_groups or () for code in group]
    require(
        parsed_groups != [] and len(set(codes)) == len(codes),
        "groups must name some categories, and none twice",
    )
    inputs = CategoryInputs.of(spark, data_dir, RunConfig(end_date))
    report = MergedHalo(
        inputs, options, output_folder(spark, out_dir), parsed_groups
    ).run_merged()
    metric_cols = [
        "own_switching_prob",
        "halo_factor",
        "alpha",
        *halo.CLASS_COLUMNS,
        "sku_total_sales",
    ]
    return report.select("halo_cover_cd", SKU, *metric_cols, *CATEGORY_LEVELS)


def all_halo(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
    recompute: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Combine each SKU's loyal-customer halo and the four halo factors from an external model into one table."""
    analysis = _create_job_analysis(spark, data_dir, run, options, out_dir)
    return store_all_halo(
        analysis.inputs, analysis.out, analysis.run(ScopeConfig(), recompute)
    )


def halo_order_export(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Export a year of self-operated orders as text, then read them back and return the repaired rows."""
    return _create_job_analysis(spark, data_dir, run, options, out_dir).lines()


def halo_orders(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
) -> DataFrame:
    """Return the year's self-operated order lines, deduplicating repeated and restated lines."""
    return _create_report_analysis(spark, data_dir, run, options).orders()


def user_spend_ranking(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
) -> DataFrame:
    """Rank all customers by annual spend, flagging as primary those who account for the top 80% of sales."""
    return (
        _create_report_analysis(spark, data_dir, run, options)
        .ranking()
        .select(
            "cover",
            "user_id",
            from_cents("total_cents").alias("total_net_sales"),
            F.col("rank").alias("sales_rank"),
            from_cents("running_sum").alias("cum_net_sales"),
            "cum_share",
            "is_primary",
        )
    )


def approx_primary_cutoff(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
) -> DataFrame:
    """Estimate the annual spend threshold above which customers account for 80% of sales, without ranking them."""
    spend = customers.sum_sku_spend(halo_orders(spark, data_dir, run, options))
    return customers.compute_primary_cutoff(
        customers.sum_customer_spend(spend), options.primary_share
    )


def user_classes(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
) -> DataFrame:
    """Classify each category's customers as focus, primary or other, by the category's share of their spend."""
    classes = _create_report_analysis(spark, data_dir, run, options).classes(CATEGORY)
    metric_cols = [
        "level3_net_sales",
        "total_net_sales",
        "category_share",
        "user_class",
    ]
    return classes.select("cover", CATEGORY, "user_id", *metric_cols)


def user_classes_merged(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
) -> DataFrame:
    """Classify customers with the sibling categories under each level-2 code merged into one scope."""
    classes = _create_report_analysis(spark, data_dir, run, options).sibling_classes()
    metric_cols = ["level3_net_sales", "category_share", "user_class"]
    return classes.select(
        "cover", SECOND_CATEGORY, "merged_cate_cd", "user_id", *metric_cols
    )


def primary_user_sku_stats(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
) -> DataFrame:
    """Return spend, basket count and order count per primary customer and SKU."""
    return _create_report_analysis(spark, data_dir, run, options).primary_sku_stats()


def sku_class_sales(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
) -> DataFrame:
    """Return each SKU's sales and customer counts by customer class (focus, primary and other)."""
    return _create_report_analysis(spark, data_dir, run, options).class_sales.drop(
        "sku_cents"
    )


def sku_loss_weights(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
) -> DataFrame:
    """Return the probability that each SKU's sales are lost rather than substituted, defaulting to the category mean."""
    analysis = _create_report_analysis(spark, data_dir, run, options)
    self_switching = analysis.fresh_self_switching()
    return halo.compute_loss_weights(analysis.class_sales, self_switching)


def focus_expected_loss(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: HaloOptions = HaloOptions(),
) -> DataFrame:
    """Compute the expected loss of each focus customer's total spend if a SKU is delisted."""
    analysis = _create_report_analysis(spark, data_dir, run, options)
    return analysis.expected_loss(analysis.fresh_self_switching())
