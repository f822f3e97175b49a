"""Ranks and running sums that scale to groups of any size.

A window partitioned by the group key would sort all of a store's customers, or all SKUs in its largest
category, in a single task. Instead, rows are range-partitioned into similarly sized partitions, numbered
within each partition, and offset by the group's totals from preceding partitions. The tie-breakers are part
of the range key, so even a value shared by a third of the rows is spread over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfshift.scratch import materialize


def rank_within(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_key: str,
    tie_break: Sequence[str] = (),
    *,
    ascending: bool = False,
) -> DataFrame:
    """Add each row's ``rank`` within its group (SQL ``RANK`` semantics) and the group size, ``group_rows``.

    The ``group_keys`` and ``sort_key`` columns must not contain nulls.
    """
    ranked = _number_rows(
        df,
        group_keys,
        sort_key,
        F.asc(sort_key) if ascending else F.desc(sort_key),
        tie_break,
        F.lit(0),
    )
    return ranked.select(*df.columns, "rank", "group_rows")


def running_sum_within(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_key: str,
    tie_break: Sequence[str],
    amount: str | None = None,
) -> DataFrame:
    """Compute each group's running sum of ``amount`` (default: ``sort_key``) in descending ``sort_key`` order.

    Adds ``rank`` (equal for ties), ``place`` (row number, with ties ordered by ``tie_break``), ``running_sum``,
    ``group_sum`` and ``positive_sum`` (the group's sum of positive amounts). Keys and amounts must not be null.
    """
    numbered = _number_rows(
        df, group_keys, sort_key, F.desc(sort_key), tie_break, F.col(amount or sort_key)
    )
    return numbered.select(
        *df.columns, "rank", "place", "running_sum", "group_sum", "positive_sum"
    )


def _number_rows(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_key: str,
    order: Column,
    tie_break: Sequence[str],
    amount: Column,
) -> DataFrame:
    partition_window = Window.partitionBy("_slice", *group_keys)
    ordered_window = partition_window.orderBy(order, *tie_break)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partitioned = df.repartitionByRange(*group_keys, order, *tie_break).withColumn(
        "_slice", F.spark_partition_id()
    )
    local_ranks = partitioned.select(
        "*",
        F.row_number().over(ordered_window).alias("_place"),
        F.sum(amount).over(running_window).alias("_sum"),
        F.sum(F.greatest(amount, F.lit(0))).over(running_window).alias("_positive"),
        F.lead("_slice").over(ordered_window).isNull().alias("_is_last"),
    ).withColumn("_rank", F.rank().over(partition_window.orderBy(order)))
    # Range boundaries are sampled, so the rows and their offsets must come from the same materialized result.
    local_ranks = materialize(local_ranks, "slices")

    offsets = materialize(
        _compute_partition_offsets(
            local_ranks.filter("_is_last"), group_keys, sort_key
        ),
        "offsets",
    )
    continues_tie = F.col(sort_key) == F.col("_previous_value")
    return local_ranks.join(offsets, ["_slice", *group_keys]).withColumns(
        {
            "rank": F.when(continues_tie, F.col("_previous_rank")).otherwise(
                F.expr("_rows_before + _rank")
            ),
            "place": F.expr("_rows_before + _place"),
            "running_sum": F.expr("_sum_before + _sum"),
        }
    )


def _compute_partition_offsets(
    last_rows: DataFrame, group_keys: Sequence[str], sort_key: str
) -> DataFrame:
    """Compute row and sum offsets from ``last_rows``, which has at most one row per group and partition."""
    group_window = Window.partitionBy(*group_keys)
    ordered_window = group_window.orderBy("_slice")
    offsets = last_rows.withColumn(
        "_rows_before", F.sum("_place").over(ordered_window) - F.col("_place")
    )
    # A tie that spans several partitions takes its rank from the first one.
    tie_rank = F.min(F.expr("_rows_before + _rank")).over(
        Window.partitionBy(*group_keys, sort_key)
    )
    return offsets.withColumn("_tie_rank", tie_rank).select(
        "_slice",
        *group_keys,
        "_rows_before",
        (F.sum("_sum").over(ordered_window) - F.col("_sum")).alias("_sum_before"),
        F.lag(sort_key).over(ordered_window).alias("_previous_value"),
        F.lag("_tie_rank").over(ordered_window).alias("_previous_rank"),
        F.sum("_place").over(group_window).alias("group_rows"),
        F.sum("_sum").over(group_window).alias("group_sum"),
        F.sum("_positive").over(group_window).alias("positive_sum"),
    )
