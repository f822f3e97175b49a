"""Deduplication by key. Uses aggregations so that duplicates are combined before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(order_by: Sequence[str]) -> Column:
    """Build a composite sort key that orders each column ascending, with nulls last."""
    return F.struct(*(field for name in order_by for field in (F.isnull(name), name)))


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the smallest ``order_by`` values for each key. Nulls sort last."""
    return _deduplicate(df, keys, F.min_by, nulls_last(order_by))


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the row with the largest ``order_by`` values for each key. Nulls sort below all other values."""
    return _deduplicate(df, keys, F.max_by, F.struct(*order_by))


def _deduplicate(
    df: DataFrame, keys: Sequence[str], agg_func, sort_key: Column
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), sort_key).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
