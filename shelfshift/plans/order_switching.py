"""Switching between SKUs or brands in a customer's consecutive baskets."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SKU
from shelfshift.concurrency import run_concurrently
from shelfshift.config import (
    ITEM_TYPES,
    RUN_DATE,
    Categories,
    RunConfig,
    ScopeConfig,
    SwitchingOptions,
)
from shelfshift.functions.dates import week_number
from shelfshift.operators import baskets, catalog, substitutes, switching
from shelfshift.operators.joins import ROWS_PER_GROUP, skew_join, split_by_group_size
from shelfshift.operators.pairing import collect_members
from shelfshift.operators.switching import PAIR_KEYS
from shelfshift.plans.catalog import scope_skus, scopes
from shelfshift.plans.log_switching import LogSwitching
from shelfshift.plans.scope_results import (
    ORDER_MODEL,
    publish,
    read_published_rows,
    overwrite_scope_files,
    scope_files,
)
from shelfshift.scratch import materialize, output_folder
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.storage import Location

BRAND_SCOPE_KIND = ScopeConfig(item_type="brand")
SELF_OPERATED_SUBCLASS_KIND = ScopeConfig(seller="self", level="lvl4")
FULL_PRICE_OPTIONS = SwitchingOptions(
    basket="order", full_price_only=True, adjust_for_variety=False
)


@dataclass(frozen=True)
class OrderSwitching:
    """Order switching analysis for all scopes at once. Reused intermediate results are materialized."""

    inputs: CategoryInputs
    kind: ScopeConfig = ScopeConfig()
    options: SwitchingOptions = SwitchingOptions()

    @property
    def scope(self) -> list[str]:
        return catalog.scope_columns(self.kind)

    def lines(self) -> DataFrame:
        period_orders = baskets.filter_by_order_date(
            self.inputs.extract("orders"), self.inputs.period
        )
        return baskets.join_lines_to_skus(
            period_orders, scope_skus(self.inputs, self.kind)
        )

    @cached_property
    def _sales(self) -> DataFrame:
        """The period's orders, pruned to the required columns and materialized so the source is scanned only once."""
        columns = [
            CATEGORY,
            SKU,
            "user_id",
            "parent_sale_ord_id",
            "sale_day",
            "sale_qtty",
            "before_prefr_amount",
        ]
        columns += baskets.BASKET_KEYS[self.options.basket]
        if self.options.full_price_only:
            columns.append("after_prefr_amount")
        period_orders = baskets.filter_by_order_date(
            self.inputs.extract("orders"), self.inputs.period
        )
        # Sorting clusters similar rows, which improves compression in this table and in downstream shuffles.
        sorted_orders = period_orders.select(
            *dict.fromkeys(columns)
        ).sortWithinPartitions(CATEGORY, SKU, "sale_day")
        return materialize(sorted_orders, "sales", compact=True)

    @cached_property
    def _quantities(self) -> DataFrame:
        return materialize(
            baskets.sum_sku_quantities(self._sales, [CATEGORY]),
            "quantities",
            compact=True,
        )

    @cached_property
    def _sold_skus(self) -> DataFrame:
        """In-scope SKUs that have sales, with their quantity sold and order line count."""
        return materialize(
            self._quantities.join(scope_skus(self.inputs, self.kind), [CATEGORY, SKU]),
            "sold-skus",
        )

    @cached_property
    def sku_items(self) -> DataFrame:
        """The best-selling SKUs of each scope, mapped to their ``item_id``."""
        if self.options.head_share < 1:
            skus = baskets.head_skus(
                self._sold_skus, self.scope, self.options.head_share
            ).select(*self.scope, SKU)
        else:
            skus = self._sold_skus.select(*self.scope, SKU).distinct()
        if self.kind.item_type == "sku":
            return materialize(skus.withColumn("item_id", F.col(SKU)), "sku-items")
        brands = catalog.resolve_first_brand(
            self.inputs.extract("attributes"), self.inputs.extract("brands")
        )
        return materialize(skus.join(brands, [CATEGORY, SKU]), "sku-items")

    @cached_property
    def _scope_items(self) -> DataFrame:
        """All ``_sold_skus`` with their ``item_id``, which is null for unmapped SKUs."""
        skus_with_items = self._sold_skus.join(
            self.sku_items, [*self.scope, SKU], "left"
        )
        return materialize(
            skus_with_items.select(*self.scope, SKU, "item_id"), "scope-items"
        )

    def _split_by_sku(self, sales: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split a subset of ``_sales`` into unskewed SKUs and skewed SKUs (too many lines for one task)."""
        return split_by_group_size(
            sales, [CATEGORY, SKU], ROWS_PER_GROUP, self._quantities, screened=True
        )

    def _item_lines(self) -> list[DataFrame]:
        """Return the order lines that have an ``item_id``, split so that each item is in only one DataFrame.

        For SKU-level items, unskewed lines are partitioned by SKU once, during or after the join,
        so aggregating them needs no further shuffle.
        """
        skus = self._scope_items.filter("item_id IS NOT NULL")
        join_keys = [CATEGORY, SKU]
        if self.kind.item_type != "sku":
            return [baskets.join_lines_to_skus(self._sales, skus)]
        unskewed_sales, skewed_sales = self._split_by_sku(self._sales)
        partitioned_lines = (
            baskets.join_lines_to_skus(unskewed_sales, skus, spread=False)
            .repartition(*join_keys)
            .withColumn("item_id", F.col(SKU))
        )
        return (
            [partitioned_lines]
            if skewed_sales is None
            else [partitioned_lines, baskets.join_lines_to_skus(skewed_sales, skus)]
        )

    @cached_property
    def _steady_items(self) -> DataFrame:
        thresholds = self.options.min_sales, self.options.min_weeks
        steady_dfs = (
            baskets.steady_items(lines, self.scope, self.inputs.period, *thresholds)
            for lines in self._item_lines()
        )
        return materialize(reduce(DataFrame.unionByName, steady_dfs), "steady-items")

    @cached_property
    def basket_lines(self) -> DataFrame:
        """Regular customers' order lines with basket numbers. Orders are counted before lines are filtered out.

        A single join adds all SKU attributes to each line, including its item's ``is_steady`` flag.
        """
        scope = self.scope
        order_count_bounds = (self.options.min_orders, self.options.max_orders)
        steady_flags = self._steady_items.selectExpr(
            *scope, "item_id", "true AS is_steady"
        )
        skus = materialize(
            skew_join(self._scope_items, steady_flags, [*scope, "item_id"], "left"),
            "flagged-skus",
        )
        unskewed_sales, skewed_user_sales = split_by_group_size(
            baskets.filter_known_users(self._sales),
            ["user_id"],
            ROWS_PER_GROUP,
            screened=True,
        )
        unskewed_sales, skewed_sku_sales = self._split_by_sku(unskewed_sales)
        lines = baskets.join_lines_to_skus(unskewed_sales, skus, spread=False)
        if skewed_sku_sales is not None:
            lines = lines.unionByName(
                baskets.join_lines_to_skus(skewed_sku_sales, skus)
            )
        # Lines without an item only contribute to customer order counts, so null their values to reduce shuffle size.
        value_columns = ("sale_day", "sale_qtty", "before_prefr_amount")
        lines = lines.withColumns(
            {
                name: F.when(F.isnotnull("item_id"), F.col(name))
                for name in value_columns
            }
        )
        numbered_lines = self._numbered(
            baskets.filter_regular_customer_lines(lines, scope, *order_count_bounds),
            together=True,
        )
        if skewed_user_sales is not None:
            lines = baskets.join_lines_to_skus(skewed_user_sales, skus)
            customers = baskets.find_regular_customers(
                lines, scope, *order_count_bounds
            )
            regular_customer_lines = skew_join(
                lines, customers, customers.columns, "left_semi"
            )
            numbered_lines = numbered_lines.unionByName(
                self._numbered(regular_customer_lines, together=False)
            )
        return materialize(numbered_lines, "basket-lines", compact=True)

    def _numbered(
        self, regular_customer_lines: DataFrame, *, together: bool
    ) -> DataFrame:
        options = self.options
        basket_keys = baskets.BASKET_KEYS[self.options.basket]
        purchases = baskets.filter_purchases(regular_customer_lines).filter(
            "item_id IS NOT NULL"
        )
        if options.full_price_only:
            purchases = baskets.filter_full_price_lines(
                purchases, options.full_price_share
            )
        basket_lines = baskets.basket_lines(
            purchases, self.scope, basket_keys, "is_steady"
        )
        return baskets.number_baskets(
            basket_lines, self.scope, basket_keys, together=together
        )

    def all_baskets(self, *basket_columns: str) -> DataFrame:
        return baskets.aggregate_basket_items(
            self.basket_lines, self.scope, *basket_columns
        )

    def order_counts(self) -> DataFrame:
        return baskets.order_counts(self.basket_lines, self.scope)

    @cached_property
    def _never_switched_to(self) -> DataFrame:
        """Steady items that appear only in customers' first baskets."""
        destinations = baskets.find_switch_destinations(
            self.basket_lines.filter("is_steady"), self.scope
        )
        unmatched_items = self._steady_items.join(
            destinations, destinations.columns, "left_anti"
        )
        return materialize(
            unmatched_items.select(*destinations.columns), "never-switched-to"
        )

    def _switched_to(self, rows: DataFrame) -> DataFrame:
        """Filter to switch destinations. Anti-joining the few exclusions usually avoids a semi-join's shuffle."""
        return skew_join(
            rows, self._never_switched_to, [*self.scope, "item_id"], "left_anti"
        )

    @cached_property
    def items(self) -> DataFrame:
        """Items whose sales across all customers are steady enough to estimate switching probabilities."""
        return self._switched_to(self._steady_items)

    def _steady_basket_lines(self) -> DataFrame:
        return self._switched_to(self.basket_lines.filter("is_steady"))

    def concentration(self) -> DataFrame:
        return switching.compute_customer_concentration(
            self._steady_basket_lines(), self.items, self.scope
        )

    @cached_property
    def item_baskets(self) -> DataFrame:
        """Basket rows for ``items``, with ``comp_index``. Basket numbers and totals refer to the full baskets.

        Rows are grouped by customer with ``collect_members``, with at most one per customer, basket and item.
        """
        customer_keys = ["user_id", *self.scope]
        basket_items = baskets.aggregate_basket_items(
            self._steady_basket_lines().repartition(*customer_keys), self.scope
        ).drop("sale_qtty")
        if self.options.adjust_for_variety:
            customer_baskets = switching.with_concentration(
                basket_items, self.items, self.scope
            )
        else:
            customer_baskets = collect_members(
                basket_items.withColumn("comp_index", F.lit(0.0)), customer_keys
            )
        return materialize(customer_baskets, "baskets", compact=True)

    @cached_property
    def adjusted(self) -> DataFrame:
        pairs = switching.compute_adjusted_spend(
            self.item_baskets, self.order_counts(), self.scope
        )
        return materialize(
            pairs.sortWithinPartitions(*self.scope, *PAIR_KEYS), "pairs", compact=True
        )

    def probabilities(self) -> DataFrame:
        return switching.compute_switching_probabilities(self.adjusted, self.scope)

    def labelled_probabilities(self) -> DataFrame:
        columns = [
            "scope_id",
            *self.scope,
            "src_item_id",
            "dst_item_id",
            "switching_prob",
            "model",
        ]
        return self._labelled(self.probabilities()).select(*columns)

    def sku_list(self) -> DataFrame:
        """Return the analyzed SKUs with their item ID and name, using the same schema for SKUs and brands."""
        if self.kind.item_type == "brand":
            return self._labelled(self.sku_items)
        sku_names = (
            self.inputs.extract("skus")
            .selectExpr(SKU, "sku_name AS item_name")
            .distinct()
        )
        return self._labelled(self.sku_items.join(sku_names, SKU))

    def run(self, out: Location) -> DataFrame:
        """Overwrite the result files of every scope and return the switching probabilities."""

        def write_result(result_name: str, rows: DataFrame) -> None:
            overwrite_scope_files(
                self.inputs, scope_files(out, result_name, self.kind), rows
            )

        run_concurrently(
            self.inputs.spark,
            [lambda: self.adjusted, lambda: write_result("scope", self._scopes)],
        )
        probabilities = self.labelled_probabilities()
        write_tasks = [
            lambda: write_result("switching_prob", probabilities),
            lambda: write_result("spendswitch", self._labelled(self.adjusted)),
            lambda: write_result("sku_in_scope", self.sku_list()),
            lambda: write_result("items", self._items_with_self_switching()),
        ]
        run_concurrently(self.inputs.spark, write_tasks)
        return probabilities

    def _items_with_self_switching(self) -> DataFrame:
        return self.items.join(
            switching.compute_self_switching_probabilities(self.adjusted, self.scope),
            [*self.scope, "item_id"],
            "left",
        )

    @cached_property
    def _scopes(self) -> DataFrame:
        return materialize(scopes(self.inputs, self.kind), "scopes")

    def _labelled(self, rows: DataFrame) -> DataFrame:
        labels = self._scopes.selectExpr(
            *self.scope, "scope_id", "item_type", f"'{ORDER_MODEL}' AS model"
        )
        return skew_join(rows, labels, self.scope)


def read_switching(
    inputs: CategoryInputs,
    out: Location,
    kind: ScopeConfig,
    result_name: str = "switching_prob",
) -> DataFrame:
    """Read a result from a completed run, combining each category's sub-scopes into one table."""
    return inputs.earlier_result(scope_files(out, result_name, kind)).withColumnRenamed(
        "cid3", CATEGORY
    )


def read_self_switching(
    inputs: CategoryInputs, out: Location, kind: ScopeConfig
) -> DataFrame:
    """Read a completed run's positive self-switching probabilities without scanning its item pairs."""
    items = read_switching(inputs, out, kind, "items").filter("selfswitching > 0")
    return items.select(CATEGORY, F.col("item_id").alias(SKU), "selfswitching")


def _create_analysis(
    spark: SparkSession, data_dir: str, run: RunConfig, options: SwitchingOptions
) -> OrderSwitching:
    return OrderSwitching(CategoryInputs.of(spark, data_dir, run), options=options)


def order_switching(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    kind: ScopeConfig = ScopeConfig(),
    options: SwitchingOptions = SwitchingOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the probability that spend on one item moves to another in the next basket. Items default to SKUs."""
    analysis = OrderSwitching(CategoryInputs.of(spark, data_dir, run), kind, options)
    return analysis.run(output_folder(spark, out_dir))


def order_switching_brand(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: SwitchingOptions = SwitchingOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Compute order switching between the brands of each category."""
    return order_switching(spark, data_dir, run, BRAND_SCOPE_KIND, options, out_dir)


def order_switching_level4(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: SwitchingOptions = SwitchingOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Compute order switching between the self-operated SKUs of each subclass.

    Each sub-scope is written to a subdirectory of its category, so the category can be read as a single table.
    """
    return order_switching(
        spark, data_dir, run, SELF_OPERATED_SUBCLASS_KIND, options, out_dir
    )


def order_switching_brand_level4(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: SwitchingOptions = SwitchingOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Compute order switching between the brands of each subclass, using only self-operated SKUs."""
    return order_switching(
        spark,
        data_dir,
        run,
        replace(SELF_OPERATED_SUBCLASS_KIND, item_type="brand"),
        options,
        out_dir,
    )


def order_switching_full_price(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute switching between individual orders at full price, so promotions are not mistaken for preference."""
    return (
        _create_analysis(spark, data_dir, run, FULL_PRICE_OPTIONS)
        .probabilities()
        .withColumn("model", F.lit(ORDER_MODEL))
    )


def publish_scope_results(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    recompute: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish SKU and brand switching by date and category, and return the published probabilities.

    If ``recompute`` is false, only the existing scope files in ``out_dir`` are published. Scopes of
    other kinds in that directory are also published, but not returned.
    """
    inputs = CategoryInputs.of(spark, data_dir, run)
    out = output_folder(spark, out_dir)
    if recompute:
        analyses = (
            OrderSwitching(inputs, ScopeConfig(item_type=item_type))
            for item_type in ITEM_TYPES
        )
        run_concurrently(spark, (partial(analysis.run, out) for analysis in analyses))
    publish(out, run.end_date, inputs.result_categories)
    return read_published_rows(inputs, out, "switching_prob", ScopeConfig())


def scope_order_lines(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    seller: str = "all",
) -> DataFrame:
    """Return the order lines used in switching analysis, with seller type, day and week."""
    lines = OrderSwitching(
        CategoryInputs.of(spark, data_dir, run), ScopeConfig(seller)
    ).lines()
    time_columns = [
        "sale_ord_tm",
        "sale_day",
        week_number("sale_day", run.period.start).alias("week_no"),
    ]
    measure_columns = ["sale_qtty", "before_prefr_amount", "after_prefr_amount"]
    return lines.select(
        CATEGORY,
        "user_id",
        "parent_sale_ord_id",
        SKU,
        "sku_type",
        *time_columns,
        *measure_columns,
    )


def head_skus(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig(), share: float = 0.8
) -> DataFrame:
    """Return the best-selling SKUs that account for ``share`` (80% by default) of each category's quantity sold."""
    analysis = _create_analysis(
        spark, data_dir, run, SwitchingOptions(head_share=share)
    )
    return baskets.head_skus(analysis.lines(), analysis.scope, share)


def sku_in_scope(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    kind: ScopeConfig = ScopeConfig(),
) -> DataFrame:
    """Return the SKUs included in order switching for each scope, with their item ID and name."""
    skus = OrderSwitching(CategoryInputs.of(spark, data_dir, run), kind).sku_list()
    return skus.select("scope_id", SKU, "item_id", "item_name", "item_type")


def day_baskets(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: SwitchingOptions = SwitchingOptions(),
) -> DataFrame:
    """Build numbered daily baskets for each regular customer and category."""
    return _create_analysis(
        spark, data_dir, run, replace(options, basket="day")
    ).all_baskets("sale_day")


def full_price_baskets(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Build one numbered basket per order from the lines purchased without a promotion."""
    return _create_analysis(spark, data_dir, run, FULL_PRICE_OPTIONS).all_baskets(
        "parent_sale_ord_id"
    )


def switching_skus(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: SwitchingOptions = SwitchingOptions(),
) -> DataFrame:
    """Return the SKUs whose sales are steady enough to estimate switching probabilities."""
    return _create_analysis(spark, data_dir, run, options).items


def spend_switch_raw(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: SwitchingOptions = SwitchingOptions(),
) -> DataFrame:
    """Compute the spend switched between each pair of SKUs across a customer's consecutive baskets."""
    basket_items = materialize(
        _create_analysis(spark, data_dir, run, options).all_baskets().drop("sale_qtty"),
        "baskets",
    )
    return switching.compute_switched_spend(basket_items, [CATEGORY])


def customer_theil_index(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: SwitchingOptions = SwitchingOptions(),
) -> DataFrame:
    """Compute each customer's spend concentration (Theil index) across the SKUs of a category."""
    return _create_analysis(spark, data_dir, run, options).concentration()


def complement_rate(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: SwitchingOptions = SwitchingOptions(),
) -> DataFrame:
    """Return SKU pairs that co-occur in baskets, scored by the variety of their customers' spend."""
    cooccurrences = switching.compute_shared_baskets(
        _create_analysis(spark, data_dir, run, options).item_baskets, [CATEGORY]
    )
    return cooccurrences.withColumnRenamed("pair_baskets", "baskets")


def basket_lift(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: SwitchingOptions = SwitchingOptions(),
) -> DataFrame:
    """Compute lift (basket co-occurrence relative to chance) per SKU pair. High lift indicates complements."""
    analysis = _create_analysis(spark, data_dir, run, options)
    basket_items = materialize(
        analysis.all_baskets().withColumn("comp_index", F.lit(0.0)), "baskets"
    )
    cooccurrences = switching.compute_shared_baskets(basket_items, [CATEGORY])
    pairs_with_lift = switching.with_lift(
        cooccurrences, basket_items, analysis.order_counts(), [CATEGORY]
    )
    count_columns = ["pair_baskets", "from_baskets", "item_baskets", "order_count"]
    return pairs_with_lift.select(CATEGORY, *PAIR_KEYS, *count_columns, "lift", "ci")


def spend_switch_adjusted(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    options: SwitchingOptions = SwitchingOptions(),
) -> DataFrame:
    """Return the switched spend per SKU pair used in order switching, adjusted for customer variety and complements."""
    adjustment_columns = ["spendswitch", "cr", "spendswitch_ca", "ci", "spendswitch_ad"]
    return _create_analysis(spark, data_dir, run, options).adjusted.select(
        CATEGORY, *PAIR_KEYS, *adjustment_columns
    )


def switching_model_agreement(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    categories: Categories = None,
) -> DataFrame:
    """Measure the agreement between order-based and browsing-based substitutes for each SKU."""
    log_analysis = LogSwitching.of(spark, data_dir, run_date, categories)
    return substitutes.compute_model_agreement(
        OrderSwitching(log_analysis.inputs).probabilities(),
        log_analysis.probabilities(),
    )


def brand_share_projection(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    steps: tuple[int, ...] = (1, 12),
) -> DataFrame:
    """Project each brand's share of category demand, assuming constant switching probabilities."""
    analysis = OrderSwitching(CategoryInputs.of(spark, data_dir, run), BRAND_SCOPE_KIND)
    return substitutes.project_brand_shares(analysis.probabilities(), steps)
