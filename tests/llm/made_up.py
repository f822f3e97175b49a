"""Helpers for building small test DataFrames. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.llm.queries import sql_definition

# Column names the operators use internally, included to test for name collisions.
CLASHING_NAMES = """anchor cluster component count digest dropped first kept label leaf length line lines n_lines
    n_words node rank row score size spans start taken target version _key_hash _slice odd.name""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_sentence(seed: int, num_words: int) -> str:
    """Generate a reproducible sentence from random syllables."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "pü", "ra", "so", "té", "vu", "wa", "xi", "zo"]
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def make_edge_case_texts(long_text_words: int = 60_000) -> list[str | None]:
    """Return null, blank, short, repetitive, unusually spaced and very long texts, including duplicates."""
    special_chars = "a b\tc\x0bd\x0ce\r\nf g \x00 \x1c😀 İ É"
    return [
        None,
        "",
        " \n\t\n",
        "x",
        "x",
        None,
        special_chars,
        "la " * 300,
        "y" * 5000,
        make_random_sentence(99, long_text_words),
        special_chars * 9,
    ]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame in three partitions, with an extra column for each of ``CLASHING_NAMES``."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(
            [None] * len(texts) if sources is None else sources, pa.string()
        ),
    }
    extra_columns = dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    return (
        spark.createDataFrame(pa.table(columns)).coalesce(3).withColumns(extra_columns)
    )


def index_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_reference_sql(data_dir: str, name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql_definition(name)).fetchall()
