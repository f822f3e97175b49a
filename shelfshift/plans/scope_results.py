"""Per-scope text outputs of the switching jobs, and functions to publish them as warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY
from shelfshift.concurrency import run_concurrently
from shelfshift.config import ScopeConfig
from shelfshift.operators import catalog
from shelfshift.operators.joins import skew_join
from shelfshift.sources.formats import COMPRESSED_TEXT, PARQUET, TEXT
from shelfshift.sources.inputs import CategoryInputs
from shelfshift.sources.tables import DatedTable
from shelfshift.storage import Location

log = logging.getLogger(__name__)

ORDER_MODEL, LOG_MODEL = "order", "log"

# Schema of each result, with columns in file order.
RESULT_SCHEMAS = {
    "scope": ", ".join(f"{name} string" for name in ("scope_id", *catalog.SCOPE_PARTS)),
    "switching_prob": """
        scope_id string, src_item_id bigint, dst_item_id bigint, switching_prob double, model string""",
    "sku_in_scope": "scope_id string, item_sku_id bigint, item_id bigint, item_name string, item_type string",
    "spendswitch": """
        scope_id string, from_item_id bigint, item_id bigint, transitions bigint, from_amount double,
        amount double, spendswitch double, cr double, spendswitch_ca double, ci double,
        spendswitch_ad double, model string""",
}

# One row per item, for jobs that only need item-level data. Not published.
_ITEMS_SCHEMA = "item_id bigint, sale_amount double, selfswitching double"

# One row per item pair. Each row repeats the full scope ID, which lists every member of a merged category.
_PAIR_RESULTS = ("switching_prob", "spendswitch")


def scope_files(
    out: Location, result_name: str, kind: ScopeConfig, model: str = ORDER_MODEL
) -> DatedTable:
    """Return a result table for the given scope kind, partitioned by scope.

    Results in ``RESULT_SCHEMAS`` are stored as text, and 'items' as Parquet.
    """
    location = out / "scopes" / model / "-".join(astuple(kind)) / result_name
    partition_cols = ("cid3", *catalog.scope_columns(kind)[1:])
    text_format = (
        COMPRESSED_TEXT
        if model == ORDER_MODEL and result_name in _PAIR_RESULTS
        else TEXT
    )
    schema, file_format = (
        (_ITEMS_SCHEMA, PARQUET)
        if result_name == "items"
        else (RESULT_SCHEMAS[result_name], text_format)
    )
    return DatedTable(location, schema, partition_cols, file_format)


def overwrite_scope_files(
    inputs: CategoryInputs, table: DatedTable, df: DataFrame
) -> None:
    inputs.store(table, df.withColumn("cid3", F.col(CATEGORY)))


def published_table(out: Location, result_name: str) -> DatedTable:
    """Return a result's published table. Writes skip rebalancing, as the source is already partitioned by category."""
    return DatedTable(
        out / "published" / result_name,
        RESULT_SCHEMAS[result_name],
        by=("cid3",),
        rebalanced=False,
    )


def filter_by_scope_kind(
    df: DataFrame, scopes: DataFrame, kind: ScopeConfig, *scope_cols: str
) -> DataFrame:
    """Filter published rows to the seller and level of ``kind``, adding ``scope_cols`` from ``scopes``."""
    matching_scopes = scopes.filter(
        (F.col("self_pop") == kind.seller) & (F.col("scope_type") == kind.level)
    )
    join_keys = ["cid3", "scope_id"]
    return skew_join(
        df, matching_scopes.select(*join_keys, *scope_cols), join_keys
    ).select(*df.columns, *scope_cols)


def read_published_rows(
    inputs: CategoryInputs,
    out: Location,
    result_name: str,
    kind: ScopeConfig,
    *scope_cols: str,
) -> DataFrame:
    """Read this run's rows from a published table that is shared across scope kinds."""
    df, scopes = (
        inputs.stored(published_table(out, name)) for name in (result_name, "scope")
    )
    return filter_by_scope_kind(df, scopes, kind, *scope_cols)


def scope_kind_folder(out: Location, kind: ScopeConfig) -> Location:
    """Return a scope kind's folder for results derived from switching, so kinds never overwrite each other."""
    return (
        out
        if (kind.seller, kind.level) == ("all", "lvl3")
        else out / f"{kind.seller}-{kind.level}"
    )


def publish(out: Location, day: date, categories: Sequence[str] | None = None) -> None:
    """Load the day's order switching results for all scopes into tables partitioned by dt and cid3.

    Missing results are skipped, and only partitions with new rows are overwritten.
    """
    kinds = [
        ScopeConfig(*name.split("-")) for name in (out / "scopes" / ORDER_MODEL).names()
    ]
    if not kinds:
        log.warning("there are no scope results to publish in %s", out.path)
        return

    def publish_result(result_name: str) -> None:
        dfs = (
            scope_files(out, result_name, kind).read(day, categories).drop("subclass")
            for kind in kinds
        )
        published_table(out, result_name).write(reduce(DataFrame.unionByName, dfs), day)

    run_concurrently(
        out.spark,
        (partial(publish_result, result_name) for result_name in RESULT_SCHEMAS),
    )
