"""Synthetic test data, including deliberately corrupted text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfshift.sources.schemas import TABLE_SCHEMAS
from tests.comparison import connect

EDGE_CASE_STRINGS = [
    "",
    " ",
    " edge ",
    "NULL",
    "\\N",
    "\\t",
    "\\134",
    "back\\slash\\",
    "tab\there",
    "line\nfeed",
    "return\r",
    '"quoted"',
    "it's",
    "#hash",
    "\0nul",
    "\ufeffmark",
    "007",
    "a/b=c%20",
    "..",
    "_hidden",
    "~7E",
    "*[?]{a,b}",
    "Case",
    "case",
    "ｗｉｄｅ",
    "奶酪",
    "😀",
    "\uffff",
    "__HIVE_DEFAULT_PARTITION__",
]

# Columns that are never null in the warehouse, in addition to dt, row_seq and all category_tree columns.
_NON_NULL_COLUMNS = {
    "order_lines": ("sale_ord_id", "item_sku_id"),
    "sku_snapshots": ("item_sku_id",),
    "candidate_skus": ("sku_id", "item_third_cate_cd"),
    "sku_attributes": ("sku_id", "item_third_cate_cd"),
    "profit_loss": ("item_sku_id",),
    "sku_estimates": ("item_sku_id",),
    "shop_snapshots": ("vender_id",),
    "shop_sku_matches": ("sku_id1", "sku_id2"),
    "shop_gmv": ("vender_id", "sku_id"),
}
_TABLES_WITHOUT_DUPLICATES = (
    "candidate_skus",
    "sku_attributes",
    "brand_names",
    "sku_estimates",
    "category_tree",
)
_CATEGORY_CODES = ["", "007", "a/b=c%20", "奶酪_😀", "tab\there", "NULL", "\\N"]
_ATTRIBUTE_NAMES = {"口味": "Size", "配料": "size", "等级": "a.`b`", "款式": "sku_id"}
_FREE_TEXT_COLUMNS = (
    "user_id",
    "user_log_acct",
    "session_id",
    "vender_id",
    "_name",
    "attr_value",
    "shop_url",
    "brand_code",
)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so no Python workers are needed."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def copy_warehouse(
    source: str, target: Path, overrides: Mapping[str, str] | None = None
) -> str:
    """Copy all tables, replacing each one in ``overrides`` with the result of its query against the source."""
    target.mkdir(parents=True, exist_ok=True)
    with connect(source) as connection:
        for name in TABLE_SCHEMAS:
            query = (overrides or {}).get(name, f"SELECT * FROM {name}")
            connection.execute(f"COPY ({query}) TO '{target / name}.parquet'")
    return str(target)


def _texts(values: Iterable[str]) -> str:
    return (
        "["
        + ", ".join(f"decode(unhex('{value.encode().hex()}'))" for value in values)
        + "]"
    )


def _remap_values_sql(
    column: str, old_values: Iterable[str], new_values: Iterable[str]
) -> str:
    return f"coalesce({_texts(new_values)}[list_position({_texts(old_values)}, {column})], {column})"


def _corrupt_column_sql(table: str, column: str, largest_categories: list[str]) -> str:
    expression = column
    if column in ("item_third_cate_cd", "cid3"):
        expression = _remap_values_sql(column, largest_categories, _CATEGORY_CODES)
    elif column == "attr_name":
        expression = _remap_values_sql(
            column, _ATTRIBUTE_NAMES.keys(), _ATTRIBUTE_NAMES.values()
        )
    elif any(part in column for part in _FREE_TEXT_COLUMNS):
        prefix = f"{_texts(EDGE_CASE_STRINGS)}[(hash({column}) % {5 * len(EDGE_CASE_STRINGS)})::INT + 1]"
        expression = (
            f"if({column} IN ('', '-1'), {column}, coalesce({prefix}, '') || {column})"
        )
    if table == "category_tree" or column in (
        "dt",
        "row_seq",
        *_NON_NULL_COLUMNS.get(table, ()),
    ):
        return f"{expression} AS {column}"
    return f"if(hash({table}, '{column}') % 67 = 0, NULL, {expression}) AS {column}"


def make_dirty_warehouse(source: str, target: Path) -> str:
    """Copy the warehouse, injecting nulls, duplicate rows and edge-case strings in codes, IDs and names."""
    overrides = {}
    with connect(source) as connection:
        by_size_sql = "SELECT item_third_cate_cd FROM candidate_skus GROUP BY 1 ORDER BY count(*) DESC, 1"
        largest_categories = [
            code for (code,) in connection.sql(by_size_sql).fetchall()
        ][: len(_CATEGORY_CODES)]
        for table in TABLE_SCHEMAS:
            columns = (
                _corrupt_column_sql(table, name, largest_categories)
                for name in connection.sql(f"FROM {table}").columns
            )
            corrupted_sql = f"SELECT {', '.join(columns)} FROM {table}"
            with_duplicates_sql = f"{corrupted_sql} UNION ALL {corrupted_sql} WHERE hash({table}) % 19 = 0"
            overrides[table] = (
                corrupted_sql
                if table in _TABLES_WITHOUT_DUPLICATES
                else with_duplicates_sql
            )
    return copy_warehouse(source, target, overrides)
