"""File formats for staged inputs and results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfshift.functions.text import (
    NULL_FIELD,
    escape_field,
    sanitize_field,
    repair_nul,
    unescape_field,
)

# The CSV writer has no option to disable quoting. Setting its special characters to one that
# sanitized fields cannot contain has the same effect.
_UNQUOTED_CSV_OPTIONS = {
    "sep": "\t",
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class NativeFormat:
    """A built-in Spark file format. ``compression`` defaults to the session's codec."""

    name: str
    compression: str | None = None

    def encode(self, schema: StructType) -> list[Column | str]:
        return schema.names

    def writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.name)
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )

    def read(
        self,
        reader: DataFrameReader,
        paths: list[str],
        schema: StructType,
        partition_cols: Sequence[StructField] = (),
    ) -> DataFrame:
        return (
            reader.format(self.name)
            .schema(StructType([*schema, *partition_cols]))
            .load(paths)
        )


@dataclass(frozen=True)
class TsvFormat:
    """Unquoted UTF-8 TSV with one row per line and fields parsed by position.

    Attributes:
        header: Start every file with the column names.
        escaped: Preserve all strings and nulls using backslash escapes. Disable for consumers that do not
            support escapes: tabs and line breaks then become spaces, and empty strings are equivalent to null.
        repair: Replace each NUL character with 's' on read.
        compression: The codec for writes. Reads detect the codec from the file extension, so uncompressed
            files remain readable.
    """

    header: bool = False
    escaped: bool = True
    repair: bool = False
    compression: str | None = None

    def encode(self, schema: StructType) -> list[Column | str]:
        encoded_cols = [self._encode(field) for field in schema]
        return (
            encoded_cols
            if self.header
            else [F.concat_ws("\t", *encoded_cols).alias("value")]
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        if self.header:
            return (
                NativeFormat("csv", self.compression)
                .writer(df)
                .options(header=True, **_UNQUOTED_CSV_OPTIONS)
            )
        return NativeFormat("text", self.compression).writer(df)

    def read(
        self,
        reader: DataFrameReader,
        paths: list[str],
        schema: StructType,
        partition_cols: Sequence[StructField] = (),
    ) -> DataFrame:
        """Parse TSV files, dropping lines with the wrong field count. Values that cannot be cast become null."""
        lines_df = reader.schema(
            StructType([StructField("value", StringType()), *partition_cols])
        ).text(paths)
        if self.header:
            lines_df = lines_df.filter(F.col("value") != "\t".join(schema.names))
        line = repair_nul(F.col("value")) if self.repair else F.col("value")
        partition_names = [field.name for field in partition_cols]
        # Exploding a single-element array stops Spark from inlining the split into the filter and evaluating it twice.
        split_df = lines_df.select(
            F.explode(F.array(F.split(line, "\t"))).alias("parts"), *partition_names
        )
        split_df = split_df.filter(F.size("parts") == len(schema))
        return split_df.select(
            *(self._decode(index, field) for index, field in enumerate(schema)),
            *partition_names,
        )

    def _encode(self, field: StructField) -> Column:
        text = F.col(field.name).cast("string")
        if not isinstance(field.dataType, StringType):
            return F.coalesce(text, F.lit(NULL_FIELD if self.escaped else "")).alias(
                field.name
            )
        return (escape_field(text) if self.escaped else sanitize_field(text)).alias(
            field.name
        )

    def _decode(self, index: int, field: StructField) -> Column:
        text = F.get("parts", index)
        if not isinstance(field.dataType, StringType):
            return text.try_cast(field.dataType).alias(field.name)
        return (
            unescape_field(text) if self.escaped else F.nullif(text, F.lit(""))
        ).alias(field.name)


FileFormat = NativeFormat | TsvFormat

PARQUET = NativeFormat("parquet", "zstd")
ORC = NativeFormat("orc")
LINES = NativeFormat("text")
TEXT = TsvFormat()
COMPRESSED_TEXT = TsvFormat(compression="gzip")
PLAIN_TEXT_WITH_HEADER = TsvFormat(header=True, escaped=False)
