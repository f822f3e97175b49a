"""Batch and streaming readers for the warehouse tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfshift.config import DateRange, require
from shelfshift.sources.formats import ORC, PARQUET, TsvFormat
from shelfshift.sources.schemas import TABLE_SCHEMAS
from shelfshift.storage import Location

log = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"

_FORMATS = {"parquet": PARQUET, "orc": ORC, "tsv": TsvFormat(header=True)}


@dataclass(frozen=True)
class Warehouse:
    """A reader for the input tables that always applies their declared schemas.

    Attributes:
        root: ``catalog:<database>``, or a directory with a ``<table>.parquet``, ``.orc`` or ``.tsv`` entry
            per table. Each entry is either a file or a directory optionally partitioned by ``dt``.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        if qualified_name := self._catalog_name(name):
            return _cast_to_schema(self.spark.table(qualified_name), schema)
        extension = self._extension(name)
        return _FORMATS[extension].read(
            self.spark.read, [self._location(name, extension).path], schema
        )

    def snapshot(self, name: str, day: date) -> DataFrame:
        return self.table(name).filter(F.col("dt") == day)

    def has_snapshot(self, name: str, day: date) -> bool:
        """Return whether the snapshot for ``day`` exists. If not, warn that dependent results are incomplete."""
        if is_missing := self.snapshot(name, day).isEmpty():
            log.warning(
                "%s has no snapshot of %s, so results for that date are left unfinished",
                name,
                day,
            )
        return not is_missing

    def loads(self, name: str, period: DateRange) -> DataFrame:
        return self.table(name).filter(period.holds("dt"))

    def loads_up_to(self, name: str, day: date) -> DataFrame:
        return self.table(name).filter(F.col("dt") <= day)

    def latest(self, name: str, also: tuple[date, ...] = ()) -> DataFrame:
        """Read the table's latest snapshot, plus the snapshots for the dates in ``also``."""
        df = self.table(name)
        latest_day = df.agg(F.max("dt")).first()[0]
        return df.filter(F.col("dt").isin(latest_day, *also))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, processing the oldest files first."""
        reader = self.spark.readStream
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if qualified_name := self._catalog_name(name):
            return _cast_to_schema(reader.table(qualified_name), schema)
        extension = self._extension(name)
        require(
            extension != "tsv", f"{name} must be Parquet or ORC to be read as a stream"
        )
        location = self._location(name, extension)
        if location.exists() and not location.is_folder():
            # The file stream source requires a directory or glob, so match a single file with a glob pattern.
            location = self._location(f"{{{name}}}", extension)
        return reader.format(extension).schema(schema).load(location.path)

    def _catalog_name(self, name: str) -> str | None:
        root = str(self.root)
        return (
            f"{root.removeprefix(CATALOG_PREFIX)}.{name}"
            if root.startswith(CATALOG_PREFIX)
            else None
        )

    def _location(self, name: str, extension: str) -> Location:
        return Location(self.spark, str(self.root)) / f"{name}.{extension}"

    def _extension(self, name: str) -> str:
        for extension in _FORMATS:
            if self._location(name, extension).exists():
                return extension
        raise FileNotFoundError(f"{self.root} has no table {name}")


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
