"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, nullcontext
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from shelfshift.storage import Location, TemporaryFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        _create_temp_subfolder(Location(spark, tempfile.gettempdir())).path
    )
    return sc.getCheckpointDir()


@lru_cache(maxsize=16)
def _create_temp_subfolder(shared: Location) -> Location:
    return TemporaryFolder(shared, "shelfshift").location


def _session_folder(spark: SparkSession) -> Location:
    return _create_temp_subfolder(Location(spark, get_checkpoint_folder(spark)))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Intended for long-running applications.

    DataFrames backed by those tables cannot be used afterwards.
    """
    with closing(TemporaryFolder(_session_folder(spark), "scope")) as folder:
        token = _current_scope.set(folder.location)
        try:
            yield
        finally:
            _current_scope.reset(token)


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique temporary path that is cleaned up when the application or ``scratch_scope`` exits."""
    return (
        _current_scope.get() or _session_folder(spark)
    ) / f"{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None) -> Location:
    """Return a job's output location: ``out_dir`` if given, otherwise a scratch folder."""
    return (
        scratch_folder(spark, "output")
        if out_dir is None
        else Location(spark, str(out_dir))
    )


def materialize(
    df: DataFrame, label: str, *, free_shuffles: bool = False, compact: bool = False
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, to avoid recomputation and truncate its lineage.

    Unlike cached blocks, a written table survives executor loss. It also allows column pruning and
    gives the planner accurate size statistics for choosing join strategies. With ``free_shuffles``,
    Spark deletes the step's shuffle files immediately instead of waiting for garbage collection.
    ``compact`` uses zstd compression, which roughly halves the size of a large table of IDs and amounts.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label).path
    with (
        _temporarily_enable(spark, _SHUFFLE_CLEANUP_KEY)
        if free_shuffles
        else nullcontext()
    ):
        # Dictionary encoding takes a quarter of the write time and rarely helps the ID columns in these tables.
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd" if compact else None
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)
