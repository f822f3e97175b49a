"""Inputs for a category run, extracted from the warehouse or read from a staging directory."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SKU
from shelfshift.config import Categories, DateRange, RunConfig
from shelfshift.operators import catalog
from shelfshift.operators.joins import skew_join
from shelfshift.sources.schemas import TABLE_SCHEMAS
from shelfshift.sources.tables import DatedTable
from shelfshift.sources.warehouse import Warehouse
from shelfshift.storage import Location

# Source warehouse table for each extract.
EXTRACT_TABLES = {
    "orders": "order_lines",
    "skus": "sku_snapshots",
    "attributes": "sku_attributes",
    "candidates": "candidate_skus",
    "gmv": "shop_gmv",
    "profit": "profit_loss",
    "matches": "shop_sku_matches",
    "brand_map": "brand_names",
    "brands": "brand_names",
}

# The brand dictionary is shared by all categories, so it is stored in a dedicated category partition.
SHARED_EXTRACT, SHARED_CATEGORY = "brands", "all"

CATEGORY_PARTITION_COLUMN = "category"


def staged_table(staging: Location, name: str) -> DatedTable:
    """Return an extract's staging table, with all source columns, partitioned by end date and target category."""
    return DatedTable(
        staging / name,
        TABLE_SCHEMAS[EXTRACT_TABLES[name]],
        by=(CATEGORY_PARTITION_COLUMN,),
        date_column="end_date",
    )


@dataclass(frozen=True)
class CategoryInputs:
    """The input data for a run's jobs, plus the date and categories that partition their results.

    Attributes:
        categories: The level-3 category codes to read, or None for all.
        merged: Treat those categories as a single category.
        staging: Read the extracts from this directory instead of querying the warehouse.
        groups: Group memberships from ``catalog.explode_group_members``. Each group is treated as a single
            category, and groups may overlap.
        subclasses: Restrict a level-4 analysis to these subclasses, leaving other subclasses' results unchanged.
        vouches: Skip completion marker checks because the caller already knows which results are complete.
    """

    warehouse: Warehouse
    period: DateRange
    categories: Categories = None
    merged: bool = False
    staging: Location | None = None
    groups: DataFrame | None = None
    subclasses: tuple[str, ...] | None = None
    vouches: bool = False
    _extracts: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, run: RunConfig) -> CategoryInputs:
        return cls(
            Warehouse(spark, data_dir), run.period, run.categories, run.merge_categories
        )

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def end_date(self) -> date:
        return self.period.end

    @property
    def result_categories(self) -> Categories:
        """The category codes of this run's result partitions, or None for all."""
        return (
            (catalog.merged_code(self.categories),) if self.merged else self.categories
        )

    def extract(self, name: str) -> DataFrame:
        """Return an extract named in ``EXTRACT_TABLES``.

        All extracts except the brand dictionary are filtered to this run's categories.
        """
        if name not in self._extracts:
            self._extracts[name] = (
                self._cut(name) if self.staging is None else self._read_staged(name)
            )
        return self._extracts[name]

    def current_candidates(self) -> DataFrame:
        return self.extract("candidates").filter(F.col("dt") == self.end_date)

    def estimates(self) -> DataFrame:
        return self.warehouse.table("sku_estimates")

    def subclass_members(self) -> DataFrame:
        df = catalog.subclass_members(self.extract("attributes"))
        return (
            df
            if self.subclasses is None
            else df.filter(F.col("subclass").isin(list(self.subclasses)))
        )

    def tree(self) -> DataFrame:
        tree_df = self.warehouse.table("category_tree")
        groups_df = (
            catalog.create_group_members(self.spark, [self.categories])
            if self.merged
            else self.groups
        )
        return (
            tree_df
            if groups_df is None
            else catalog.build_merged_tree(tree_df, groups_df)
        )

    @cached_property
    def is_complete(self) -> bool:
        """Whether the end date's SKU snapshot, which all results depend on, is available."""
        return self.warehouse.has_snapshot(EXTRACT_TABLES["skus"], self.end_date)

    def in_categories(self, df: DataFrame) -> DataFrame:
        """Filter to this run's categories and map their codes to ``result_categories``."""
        if self.groups is not None:
            return catalog.map_categories_to_groups(df, self.groups)
        if self.categories is None:
            return df.filter(F.col(CATEGORY).isNotNull())
        filtered_df = df.filter(F.col(CATEGORY).isin(list(self.categories)))
        return (
            catalog.merge_categories(filtered_df, self.categories)
            if self.merged
            else filtered_df
        )

    def stored(self, table: DatedTable) -> DataFrame:
        """Read this run's partitions of a result table."""
        return table.read(self.end_date, self.result_categories)

    def vouching(self) -> CategoryInputs:
        """Return a copy that skips completion marker checks.

        Intended for callers that have just written the upstream results or track them in a run log.
        """
        return replace(self, vouches=True)

    def earlier_result(self, table: DatedTable) -> DataFrame:
        """Read an upstream job's result, raising if it is not marked complete (unless ``vouches`` is set)."""
        if not self.vouches and not table.is_finished(
            self.end_date, self.result_categories
        ):
            scope = (
                "all categories"
                if self.categories is None
                else ", ".join(self.result_categories)
            )
            raise FileNotFoundError(
                f"{table.location.path} holds no finished result of {self.end_date} for {scope}"
            )
        return self.stored(table)

    def store(self, table: DatedTable, df: DataFrame) -> None:
        """Overwrite this run's partitions of a result table.

        Completion markers are written only for whole categories computed from complete inputs.
        """
        if self.groups is None and self.subclasses is None and self.is_complete:
            table.replace(df, self.end_date, self.result_categories)
        else:
            table.write(df, self.end_date)

    def _read_staged(self, name: str) -> DataFrame:
        table = staged_table(self.staging, name)
        if name == SHARED_EXTRACT:
            return table.read(self.end_date).drop(
                table.date_column, CATEGORY_PARTITION_COLUMN
            )
        return (
            self.stored(table)
            .drop(table.date_column, CATEGORY)
            .withColumnRenamed(CATEGORY_PARTITION_COLUMN, CATEGORY)
        )

    def _cut(self, name: str) -> DataFrame:
        warehouse = self.warehouse
        table_name = EXTRACT_TABLES[name]
        match name:
            case "brands":
                return warehouse.snapshot(table_name, self.end_date)
            case "skus" | "attributes":
                df = warehouse.snapshot(table_name, self.end_date)
            case "brand_map":
                df = warehouse.snapshot(table_name, self.end_date).filter("status = 1")
            case "orders":
                # Order lines can arrive long after the order date, so the load date has no upper bound.
                orders_df = warehouse.table(table_name).filter(
                    F.col("dt") >= self.period.start
                )
                df = orders_df.filter(self.period.holds("sale_ord_dt")).filter(
                    "sale_ord_valid_flag = 1"
                )
            case "candidates":
                df = warehouse.loads_up_to(table_name, self.end_date)
            case "gmv":
                df = warehouse.loads_up_to(table_name, self.end_date).withColumn(
                    CATEGORY, F.col("cid3")
                )
            case "profit":
                return self._with_sku_category(
                    warehouse.loads(table_name, self.period), SKU
                )
            case "matches":
                return self._with_sku_category(warehouse.latest(table_name), "sku_id1")
        return self.in_categories(df)

    def _with_sku_category(self, df: DataFrame, sku_col: str) -> DataFrame:
        return skew_join(
            df,
            catalog.get_sku_categories(self.extract("skus")).withColumnRenamed(
                SKU, sku_col
            ),
            [sku_col],
        )
