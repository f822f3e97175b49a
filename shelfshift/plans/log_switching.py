"""Switching probabilities between SKUs or brands viewed in the same session."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SKU
from shelfshift.concurrency import run_concurrently
from shelfshift.config import (
    CLICK_LOG_DAYS,
    RUN_DATE,
    Categories,
    DateRange,
    RunConfig,
    ScopeConfig,
)
from shelfshift.operators import browsing, catalog, substitutes
from shelfshift.operators.joins import skew_join
from shelfshift.plans.catalog import scope_skus
from shelfshift.plans.scope_results import LOG_MODEL, overwrite_scope_files, scope_files
from shelfshift.scratch import materialize, output_folder
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.storage import Location


@dataclass(frozen=True)
class LogSwitching:
    """Click log switching analysis over the 91 days before ``run_date``, using the previous month-end SKU snapshot."""

    inputs: CategoryInputs
    run_date: date
    kind: ScopeConfig = ScopeConfig()

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        run_date: date,
        categories: Categories,
        **kind: str,
    ) -> LogSwitching:
        inputs = CategoryInputs.of(
            spark, data_dir, RunConfig.before(run_date, categories)
        )
        return cls(inputs, run_date, ScopeConfig(**kind))

    @property
    def scope(self) -> list[str]:
        return catalog.scope_columns(self.kind)

    @property
    def session(self) -> list[str]:
        return [*browsing.SESSION_KEY, "user_log_acct", *self.scope]

    def sku_items(self) -> DataFrame:
        """Map each SKU in scope to its ``item_id``. At brand level, a SKU with two brands maps to both."""
        skus = scope_skus(self.inputs, self.kind)
        if self.kind.item_type == "sku":
            return skus.withColumn("item_id", F.col(SKU))
        brands = catalog.resolve_all_brands(
            self.inputs.extract("attributes"), self.inputs.extract("brands")
        )
        return skus.join(brands, [CATEGORY, SKU])

    def view_counts(self) -> DataFrame:
        page_views = self.inputs.warehouse.loads(
            "page_views", DateRange.before(self.run_date, CLICK_LOG_DAYS)
        )
        session_views = browsing.session_views(
            self.inputs.in_categories(page_views)
        ).filter("user_log_acct IS NOT NULL")
        item_views = skew_join(session_views, self.sku_items(), [CATEGORY, SKU])
        return materialize(
            browsing.count_views(item_views, self.session), "view-counts", compact=True
        )

    def probabilities(self) -> DataFrame:
        pair_counts = browsing.count_view_pairs(
            self.view_counts(), self.session, self.scope
        )
        return browsing.compute_view_switching(pair_counts, self.scope)

    def run(self, out: Location) -> DataFrame:
        """Overwrite each scope's output files and return the switching probabilities."""
        steps = [lambda: self._write_probabilities(out)]
        if self.kind.item_type == "brand":
            steps.append(
                lambda: self._write(
                    out, "sku_in_scope", self._with_scope(self.sku_items())
                )
            )
        return run_concurrently(self.inputs.spark, steps)[0]

    def _write_probabilities(self, out: Location) -> DataFrame:
        pair_cols = [
            "src_item_id",
            "dst_item_id",
            "page_views_switch",
            "switching_prob",
        ]
        probabilities = materialize(
            self.probabilities().select(*self.scope, *pair_cols), "log-switching"
        )
        result = self._with_scope(probabilities).select(
            "scope_id", *self.scope, *pair_cols, F.lit(LOG_MODEL).alias("model")
        )
        self._write(out, "switching_prob", result)
        return result

    def _with_scope(self, df: DataFrame) -> DataFrame:
        return catalog.with_scope(df, self.inputs.tree(), self.kind)

    def _write(self, out: Location, result_name: str, df: DataFrame) -> None:
        overwrite_scope_files(
            self.inputs, scope_files(out, result_name, self.kind, LOG_MODEL), df
        )


def log_switching_sku(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    categories: Categories = None,
    seller: str = "all",
    out_dir: str | None = None,
) -> DataFrame:
    """Compute SKU-to-SKU switching probabilities per category from browsing sessions."""
    analysis = LogSwitching.of(spark, data_dir, run_date, categories, seller=seller)
    return analysis.run(output_folder(spark, out_dir))


def log_switching_brand(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    categories: Categories = None,
    seller: str = "all",
    out_dir: str | None = None,
) -> DataFrame:
    """Compute brand-to-brand switching probabilities per category from browsing sessions."""
    analysis = LogSwitching.of(
        spark, data_dir, run_date, categories, seller=seller, item_type="brand"
    )
    return analysis.run(output_folder(spark, out_dir))


def log_switching_level4(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    categories: Categories = None,
    seller: str = "pop",
    item_type: str = "sku",
    out_dir: str | None = None,
) -> DataFrame:
    """Compute switching probabilities per category subclass from browsing sessions. Defaults to marketplace SKUs."""
    scope_kwargs = {"seller": seller, "level": "lvl4", "item_type": item_type}
    return LogSwitching.of(spark, data_dir, run_date, categories, **scope_kwargs).run(
        output_folder(spark, out_dir)
    )


def approx_log_switching(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    categories: Categories = None,
    min_probability: float = 0.1,
    max_error: float = 0.015,
) -> DataFrame:
    """Estimate each SKU's high-probability substitutes. Use when crawler sessions make the full pair table too expensive."""
    analysis = LogSwitching.of(spark, data_dir, run_date, categories)
    view_counts = analysis.view_counts()
    return browsing.estimate_view_switching(
        view_counts, analysis.session, analysis.scope, min_probability, max_error
    )


def top_substitutes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    categories: Categories = None,
    limit: int = 5,
) -> DataFrame:
    """Return each SKU's top ``limit`` substitutes that are still available for sale."""
    analysis = LogSwitching.of(spark, data_dir, run_date, categories)
    return substitutes.find_top_substitutes(
        analysis.probabilities(), analysis.inputs.extract("skus"), limit
    )


def substitution_clusters(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    categories: Categories = None,
    min_probability: float = 0.05,
) -> DataFrame:
    """Cluster SKUs that customers treat as interchangeable, so that an assortment can cover each cluster."""
    probabilities = LogSwitching.of(
        spark, data_dir, run_date, categories
    ).probabilities()
    return substitutes.find_substitution_clusters(probabilities, min_probability)
