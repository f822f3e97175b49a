"""Reader for the category tree text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfshift.sources.formats import PLAIN_TEXT_WITH_HEADER
from shelfshift.sources.schemas import CATEGORY_FILE_SCHEMA


def read_category_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single TSV file with a header into the ``category_tree`` schema.

    ``line_no`` increases in file order but is not necessarily consecutive.
    """
    df = PLAIN_TEXT_WITH_HEADER.read(
        spark.read, [str(path)], StructType.fromDDL(CATEGORY_FILE_SCHEMA)
    )
    return df.select(F.monotonically_increasing_id().alias("line_no"), "*")
