"""SparkSession builders tuned for these jobs. The settings do not affect job results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Pairwise joins fan out their input, so even small partitions justify a separate task.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side fits this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# In local mode, runtime is dominated by the setup overhead of many short stages.
_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def cluster_session(name: str) -> SparkSession:
    """Return the session configured by spark-submit, using the recommended settings for any unset keys."""
    spark = SparkSession.builder.appName(name).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session for development and tests."""
    sizing = {"spark.sql.shuffle.partitions": str(cores), "spark.driver.memory": memory}
    builder = SparkSession.builder.appName("shelfshift").master(f"local[{cores}]")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **_LOCAL_SETTINGS, **sizing, **(settings or {})}
    ).getOrCreate()
