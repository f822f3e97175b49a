"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.scratch import materialize

# Maximum group size for a single task. Larger groups are distributed across tasks.
ROWS_PER_GROUP = 50_000

# Caps the number of partial counts that each task shuffles when prefiltering for large groups.
_PREFILTER_BUCKETS = 8192


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys to 16 bits, just enough for fast sorting: the hash is shuffled per row and does not compress."""
    return F.xxhash64(*keys).bitwiseAND(0xFFFF).alias("_key_hash")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split the hot keys of ``df``.

    Spark splits a skewed partition only when both sides were shuffled for the join itself and
    nothing downstream relies on the join's partitioning. Neither holds for a table that was just
    aggregated by the same keys. Adding the key hash as a join key forces dedicated shuffles for
    the join. Spark may still broadcast ``lookup_df`` if it is below the broadcast threshold.
    """
    key_hash = _key_hash(keys)
    joined = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def with_group_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    *aggregates: Column,
    few_groups: bool = False,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without confining each group to one task.

    Uses a null-safe variant of ``skew_join``. This stops Spark from adding a null filter to just one side,
    so both sides can reuse the shuffles that produce ``df``. With ``few_groups``, the aggregates are
    materialized first, so that Spark knows their size and can broadcast them instead of shuffling ``df``.
    """
    hashed = df.select("*", _key_hash(group_keys))
    key_aliases = {name: f"_group_{name}" for name in ("_key_hash", *group_keys)}
    group_totals = (
        df.groupBy(*group_keys).agg(*aggregates).select("*", _key_hash(group_keys))
    )
    if few_groups:
        group_totals = materialize(group_totals, "totals")
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return hashed.join(
        group_totals.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop("_key_hash", *key_aliases.values())


def split_by_group_size(
    df: DataFrame,
    group_keys: Sequence[str],
    limit: int,
    sizes: DataFrame | None = None,
    *,
    screened: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into (small, large) without splitting any group. Small groups have at most ``limit`` rows.

    The large part is None if there are no large groups. Hash collisions may put a few small groups in it.
    Pass ``sizes`` to avoid counting rows; its ``lines`` column must sum to at least each group's size.
    ``screened`` prefilters by hash bucket, then counts only the groups in buckets that exceed ``limit``.
    The result is the same, but it scans the group keys twice instead of shuffling every group's counts.
    """
    size_key = F.hash(*group_keys).alias("_size_key")
    hashed = df.select("*", size_key)
    counts = (
        df.select(size_key, F.lit(1).alias("lines"))
        if sizes is None
        else sizes.select(size_key, "lines")
    )
    if screened:
        counts = counts.withColumn(
            "_bucket", F.pmod("_size_key", F.lit(_PREFILTER_BUCKETS))
        )
        large_buckets = _find_keys_above_limit(counts, "_bucket", limit)
        if large_buckets.isEmpty():
            return df, None
        counts = counts.join(large_buckets, "_bucket", "left_semi")
    large_groups = _find_keys_above_limit(counts, "_size_key", limit)
    if large_groups.isEmpty():
        return df, None
    return tuple(
        hashed.join(large_groups, "_size_key", how).drop("_size_key")
        for how in ("left_anti", "left_semi")
    )


def _find_keys_above_limit(counts: DataFrame, key: str, limit: int) -> DataFrame:
    totals = counts.groupBy(key).agg(F.sum("lines").alias("count"))
    return materialize(totals.filter(F.col("count") > limit), "large-groups")
