"""Data profiling for the raw order and page view feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SKU
from shelfshift.functions.dates import calendar_day
from shelfshift.operators.joins import skew_join

# 2**14 HyperLogLog registers give a standard error of 0.8%. Small sets use sparse mode and are nearly exact.
_SKETCH_BITS = 14


def compute_load_quality(
    df: DataFrame, snapshot: DataFrame, time_column: str, is_anonymous: Column
) -> DataFrame:
    """Count duplicate, late, null-timestamp, anonymous, unknown-SKU and miscategorised rows per load date."""
    deduplicated = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    skus = snapshot.selectExpr(
        SKU, f"{CATEGORY} AS filed_under", "true AS is_known"
    ).distinct()
    checks = {
        "late_rows": F.col("dt") > calendar_day(time_column),
        "untimed_rows": F.isnull(time_column),
        "anonymous_rows": is_anonymous,
        "unknown_sku_rows": F.isnull("is_known"),
        "misfiled_rows": F.col("is_known") & ~F.equal_null("filed_under", CATEGORY),
    }
    by_day = skew_join(deduplicated, skus, [SKU], "left").groupBy("dt")
    return by_day.agg(
        F.sum("copies").alias("row_count"),
        F.expr("sum(copies - 1) AS repeated_rows"),
        *(
            F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ),
    )


def estimate_reach(df: DataFrame, user_id: Column) -> DataFrame:
    """Return the exact row count (``rows``) and approximate distinct non-null user count (``people``) per SKU."""
    # Hash the IDs first: the sketch skips empty strings, which are valid account IDs.
    user_hash = F.when(user_id.isNotNull(), F.xxhash64(user_id))
    by_sku = df.filter(F.col(SKU).isNotNull()).groupBy(SKU)
    sketches = by_sku.agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(user_hash, _SKETCH_BITS).alias("seen"),
    )
    # A merged sketch is estimated from its registers alone, so the self-union makes the result order-independent.
    return sketches.selectExpr(
        SKU, "rows", "hll_sketch_estimate(hll_union(seen, seen)) AS people"
    )
