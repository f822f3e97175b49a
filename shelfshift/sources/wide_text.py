"""Wide-format TSV reports whose columns vary by category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY, SKU
from shelfshift.functions.text import sanitize_field
from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize
from shelfshift.sources.formats import LINES
from shelfshift.sources.tables import DatedTable
from shelfshift.storage import Location

ATTRIBUTE_PREFIX = "attr:"


def wide_text_table(
    location: Location, group_cols: Sequence[str] = (CATEGORY,)
) -> DatedTable:
    """Return the output table for ``format_wide_text``, partitioned by ``group_cols`` and ``part``.

    Each partition contains a single file that starts with the header.
    """
    return DatedTable(
        location, "value string", (*group_cols, "part"), LINES, file_order="position"
    )


def format_wide_text(
    skus_df: DataFrame,
    attr_names_df: DataFrame,
    group_cols: Sequence[str] = (CATEGORY,),
    rows_per_file: int = 500_000,
) -> DataFrame:
    """Format each group's report as TSV lines, expanding the ``attributes`` map into the category's ``names``."""
    base_cols = [name for name in skus_df.columns if name != "attributes"]
    file_counts_df = skus_df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / rows_per_file).alias("parts")
    )
    layouts_df = materialize(
        file_counts_df.join(attr_names_df, CATEGORY, "left"), "layouts"
    )

    attr_headers = F.transform(
        "names", lambda name: sanitize_field(F.concat(F.lit(ATTRIBUTE_PREFIX), name))
    )
    headers_df = layouts_df.select(
        *group_cols,
        F.expr("explode(sequence(0, parts - 1)) AS part"),
        F.lit(0).alias("position"),
        F.concat_ws("\t", F.lit("\t".join(base_cols)), attr_headers).alias("value"),
    )
    values = F.transform(
        "names", lambda name: sanitize_field(F.try_element_at("attributes", name))
    )
    body_df = skew_join(skus_df, layouts_df, group_cols).select(
        *group_cols,
        F.pmod(F.xxhash64(SKU), F.col("parts")).alias("part"),
        F.lit(1).alias("position"),
        F.concat_ws(
            "\t",
            *(sanitize_field(F.col(name).cast("string")) for name in base_cols),
            values,
        ).alias("value"),
    )
    return headers_df.unionByName(body_df).withColumn(
        "part", F.col("part").cast("string")
    )
