"""Date-partitioned result tables written with dynamic partition overwrite."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from shelfshift.concurrency import run_concurrently
from shelfshift.functions.text import (
    DIGEST_MARKER,
    folder_key,
    folder_name,
    folder_text,
)
from shelfshift.sources.formats import PARQUET, FileFormat
from shelfshift.storage import Location

# Completion marker for a write that covered every category. No encoded partition value has this prefix.
_ALL_CATEGORIES = "~all"


@dataclass(frozen=True)
class DatedTable:
    """A table partitioned as ``<location>/<date_column>=<day>/<by>=<value>/...``.

    Partition values too long for a directory name are replaced by their digest. The full values are stored
    in the ``_values`` lookup table.

    Attributes:
        columns: The schema of the data files, as a DDL string.
        by: String columns that subpartition each date; the first is the category.
        file_order: Write each partition as a single file sorted by this column. The caller must bound
            the partition size.
        rebalanced: Rebalance by the partition columns before writing. This does not reduce the file count
            if the rows are already colocated or there are few partitions.
    """

    location: Location
    columns: str
    by: tuple[str, ...] = ()
    format: FileFormat = PARQUET
    date_column: str = "dt"
    file_order: str | None = None
    rebalanced: bool = True

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def _folder(self, day: date) -> Location:
        return self.location / f"{self.date_column}={day}"

    def write(self, df: DataFrame, day: date) -> None:
        """Overwrite only the date's partitions that are present in ``df``.

        Existing partitions are retained until the whole write succeeds.
        """
        self._write(self._dated(df, day), [day])

    def replace(
        self, df: DataFrame, day: date, categories: Sequence[str] | None = None
    ) -> None:
        """Replace all data for the date and categories (None for all) with ``df``.

        Unlike ``write``, this also truncates stale partitions from earlier runs that are absent from ``df``.
        """
        self.replace_days(self._dated(df, day), [day], categories)

    def replace_days(
        self,
        df: DataFrame,
        days: Sequence[date],
        categories: Sequence[str] | None = None,
    ) -> None:
        """Like ``replace``, but for multiple dates. ``df`` must include the date column."""
        old_files = {
            partition: partition.names()
            for day in days
            for partition in self._partitions(day, categories)
        }
        self._write(df, days)
        stale = [
            partition
            for partition, files in old_files.items()
            if files and partition.names() == files
        ]
        run_concurrently(
            self.location.spark,
            (partial(self._write_no_rows, partition) for partition in stale),
        )
        for day in days:
            self.mark_finished(day, categories)

    def mark_finished(self, day: date, categories: Sequence[str] | None = None) -> None:
        for name in self._marker_names(categories):
            (self._markers(day) / name).touch()

    def read(self, day: date, categories: Sequence[str] | None = None) -> DataFrame:
        """Read one date without listing the others. Return an empty DataFrame if it was never written."""
        return self.read_days([day], categories)

    def read_days(
        self, days: Sequence[date], categories: Sequence[str] | None = None
    ) -> DataFrame:
        spark = self.location.spark
        partition_cols = [StructField(self.date_column, DateType())]
        partition_cols += [StructField(name, StringType()) for name in self.by]
        paths = [
            date_dir.path for date_dir in map(self._folder, days) if date_dir.exists()
        ]
        if not paths:
            return _create_empty_df(spark, [*self._fields, *partition_cols])
        df = self.format.read(
            spark.read.option("basePath", self.location.path),
            paths,
            self._fields,
            partition_cols,
        )
        if categories is not None:
            df = df.filter(
                F.col(self.by[0]).isin([folder_name(code) for code in categories])
            )
        if not self._long_values.exists():
            return df.withColumns({name: folder_text(F.col(name)) for name in self.by})
        reader = spark.read.schema("key string, value string").option(
            "recursiveFileLookup", "true"
        )
        lookup_df = reader.parquet(self._long_values.path).distinct()
        for name in self.by:
            joined_df = df.join(lookup_df.toDF(name, "_value"), name, "left")
            df = joined_df.withColumn(
                name, folder_text(F.col(name), F.col("_value"))
            ).select(*df.columns)
        return df

    def is_finished(self, day: date, categories: Sequence[str] | None = None) -> bool:
        """Return whether ``replace`` completed for the date and each category (None requires an all-category write).

        Only completion markers are checked, since an interrupted write may leave data files behind.
        """
        markers = set(self._markers(day).names())
        return _ALL_CATEGORIES in markers or markers.issuperset(
            self._marker_names(categories)
        )

    def _markers(self, day: date) -> Location:
        return self.location / "_finished" / f"{self.date_column}-{day}"

    @staticmethod
    def _marker_names(categories: Sequence[str] | None) -> list[str]:
        return (
            [_ALL_CATEGORIES]
            if categories is None
            else [folder_name(code) for code in categories]
        )

    @property
    def _long_values(self) -> Location:
        return self.location / "_values"

    def _dated(self, df: DataFrame, day: date) -> DataFrame:
        return df.withColumn(self.date_column, F.lit(day))

    def _write(self, df: DataFrame, days: Sequence[date]) -> None:
        writer = self.format.writer(self._arranged(df)).partitionBy(
            self.date_column, *self.by
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.location.path
        )
        for depth, name in enumerate(self.by):
            if any(
                self._folder(day).holds(f"{'*/' * depth}{name}={DIGEST_MARKER}*")
                for day in days
            ):
                values_df = df.select(
                    folder_key(F.col(name)).alias("key"), F.col(name).alias("value")
                )
                lookup_df = values_df.filter(
                    F.col("key").startswith(DIGEST_MARKER)
                ).distinct()
                lookup_df.write.parquet((self._long_values / uuid.uuid4().hex).path)

    def _write_no_rows(self, partition: Location) -> None:
        empty_df = _create_empty_df(self.location.spark, self._fields).select(
            *self.format.encode(self._fields)
        )
        self.format.writer(empty_df).mode("overwrite").save(partition.path)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Encode and distribute rows for writing, so small partitions get one file and skewed ones get several."""
        partition_cols = [self.date_column, *self.by]
        key_exprs = [
            F.col(self.date_column),
            *(folder_key(F.col(name)).alias(name) for name in self.by),
        ]
        output_cols = [*self.format.encode(self._fields), *key_exprs]
        if not self.by or not self.rebalanced:
            return df.select(*output_cols)
        if self.file_order:
            repartitioned_df = df.select(*output_cols, self.file_order).repartition(
                *partition_cols
            )
            return repartitioned_df.sortWithinPartitions(
                *partition_cols, self.file_order
            ).drop(self.file_order)
        # Rebalancing splits skewed partitions by shuffle size, which avoids recomputing the input to sample it.
        # Encode after the shuffle, since numeric values are smaller than their string form.
        aliases = {f"_folder_{name}": name for name in partition_cols}
        keyed_df = df.select(
            *self._fields.names,
            *(expr.alias(name) for expr, name in zip(key_exprs, aliases)),
        )
        keyed_df = keyed_df.hint("rebalance", *aliases)
        return keyed_df.select(
            *self.format.encode(self._fields), *aliases
        ).withColumnsRenamed(aliases)

    def _partitions(
        self, day: date, categories: Sequence[str] | None
    ) -> list[Location]:
        """Return the leaf partition directories for the date and categories."""
        dirs = [self._folder(day)]
        for depth, column in enumerate(self.by):
            prefix = f"{column}="
            if depth == 0 and categories is not None:
                dirs = [dirs[0] / (prefix + folder_name(code)) for code in categories]
            else:
                dirs = [
                    parent / name
                    for parent in dirs
                    for name in parent.names()
                    if name.startswith(prefix)
                ]
        return dirs


def _create_empty_df(spark: SparkSession, fields: Sequence[StructField]) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    )
