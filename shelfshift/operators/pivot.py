"""Pivot attribute maps into columns, where each category has its own set of attributes.

A single schema for all categories would grow with the category count and be mostly null. Instead, each
row stores two parallel arrays: its category's attribute names and the corresponding values.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.codes import CATEGORY


def attributes_to_arrays(df: DataFrame) -> DataFrame:
    """Replace the ``attributes`` map and the category's ``names`` with ``attr_names`` and ``attr_values`` arrays."""
    values = F.transform("names", lambda name: F.try_element_at("attributes", name))
    return df.withColumns({"attr_names": F.col("names"), "attr_values": values}).drop(
        "attributes", "names"
    )


def pivot_attributes(df: DataFrame, category: str) -> DataFrame:
    """Pivot one category's attribute arrays into columns, keeping the original ``attr_name`` in column metadata."""
    df = df.filter(F.col(CATEGORY) == category)
    (names,) = df.select("attr_names").first() or ([],)
    base_columns = df.drop("attr_names", "attr_values").columns
    columns = enumerate(sanitize_column_names(names, base_columns).items())
    values = (
        F.get("attr_values", i).alias(column, metadata={"attr_name": name})
        for i, (name, column) in columns
    )
    return df.select(*base_columns, *values)


def sanitize_column_names(
    names: Iterable[str], taken: Sequence[str] = ()
) -> dict[str, str]:
    """Map each name to a valid column name that is unique under Spark's case-insensitive resolution."""
    used = {name.lower() for name in taken}
    columns = {}
    for name in names:
        column = base_name = re.sub(r"\W", "_", name) or "_"
        suffix = 1
        while column.lower() in used:
            suffix += 1
            column = f"{base_name}_{suffix}"
        used.add(column.lower())
        columns[name] = column
    return columns
