"""Result tables registered in the session catalog."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfshift.config import require
from shelfshift.functions.text import folder_key, folder_name
from shelfshift.storage import Location

# Not every string is a valid catalog partition value, so the exact category code is also stored in this column.
EXACT_CATEGORY_COLUMN = "category_code"


@dataclass(frozen=True)
class Database:
    """A database in the session catalog."""

    spark: SparkSession
    name: str

    @classmethod
    def open(cls, output_dir: Location, name: str | None = None) -> Database:
        """Open a database, creating it under ``output_dir`` if missing. The default name is derived from that path."""
        name = name or f"shelfshift_{sha256(output_dir.path.encode()).hexdigest()[:16]}"
        require(
            bool(re.fullmatch(r"\w+", name, re.ASCII)),
            f"database must be a plain name; got {name!r}",
        )
        location = _quote_sql_string((output_dir / f"{name}.db").path)
        output_dir.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {location}"
        )
        return cls(output_dir.spark, name)

    @property
    def location(self) -> Location:
        metadata = dict(self.spark.sql(f"DESCRIBE DATABASE `{self.name}`").collect())
        return Location(self.spark, metadata["Location"])


@dataclass(frozen=True)
class CatalogTable:
    """A table with the DDL schema ``columns``, partitioned by ``dt`` and an optional ``category`` column."""

    database: Database
    name: str
    columns: str
    category: str | None = None
    format: str = "parquet"

    @property
    def full_name(self) -> str:
        return f"`{self.database.name}`.`{self.name}`"

    def write(self, df: DataFrame, day: date, *, rebalance: bool = True) -> None:
        """Overwrite the date's partition or, if partitioned by category, only its categories present in ``df``.

        ``rebalance`` is unnecessary when the input is read from one directory per category.
        """
        self._create_if_missing()
        column_names = StructType.fromDDL(self.columns).names
        if self.category is None:
            query = f"INSERT OVERWRITE TABLE {self.full_name} PARTITION (dt = DATE '{day}') SELECT * FROM {{rows}}"
            self.database.spark.sql(query, rows=df.select(*column_names))
            return
        partition_cols = [
            F.lit(day).alias("dt"),
            folder_key(F.col(self.category)).alias(self.category),
        ]
        projected_df = df.select(
            *column_names,
            F.col(self.category).alias(EXACT_CATEGORY_COLUMN),
            *partition_cols,
        )
        output_df = (
            projected_df.hint("rebalance", self.category) if rebalance else projected_df
        )
        output_df.write.insertInto(self.full_name, overwrite=True)

    def read(
        self, days: Sequence[date], categories: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given dates and categories (None for all). Other partitions are pruned before file listing."""
        self._create_if_missing()
        df = self.database.spark.table(self.full_name).filter(
            F.col("dt").isin(list(days))
        )
        if self.category is None:
            return df
        if categories is not None:
            df = df.filter(
                F.col(self.category).isin([folder_name(code) for code in categories])
            )
        return df.withColumn(self.category, F.col(EXACT_CATEGORY_COLUMN)).drop(
            EXACT_CATEGORY_COLUMN
        )

    def _create_if_missing(self) -> None:
        spark = self.database.spark
        if spark.catalog.tableExists(self.full_name):
            return
        schema_ddl = f"{self.columns}, dt date"
        partition_cols = "dt"
        if self.category is not None:
            schema_ddl += f", {EXACT_CATEGORY_COLUMN} string, {self.category} string"
            partition_cols += f", {self.category}"
        location = self.database.location / self.name
        # An in-memory catalog loses the table metadata when the session ends, but the data files remain.
        has_files = bool(location.names())
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.full_name} ({schema_ddl}) USING {self.format}
                OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_cols})
                LOCATION {_quote_sql_string(location.path)}"""
        )
        if has_files:
            spark.catalog.recoverPartitions(self.full_name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
