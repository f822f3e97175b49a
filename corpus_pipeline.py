"""Corpus pipeline that turns raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Every stage except the last returns a DataFrame of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.llm.corpus import read_table
from shelfshift.llm.line_dedup import drop_template_lines
from shelfshift.llm.mixing import mix_documents
from shelfshift.llm.near_dedup import SimilarityOptions, drop_near_duplicates
from shelfshift.llm.packing import pack_documents
from shelfshift.llm.quality import fit_line_model, filter_by_quality
from shelfshift.llm.queries import SOURCE_MIX
from shelfshift.llm.words import WORD_PATTERN
from shelfshift.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and are classified as mostly content."""
    return filter_by_quality(
        docs.select(*DOCUMENT_COLUMNS),
        fit_line_model(docs, read_table(spark, sf_dir, "labels")),
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines from all but their first document, then drop documents with no words."""
    cleaned = drop_template_lines(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(cleaned.filter(F.col("text").rlike(WORD_PATTERN)))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityOptions(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target share of the word count."""
    return _recompute_n_chars(mix_documents(docs.select(*DOCUMENT_COLUMNS), SOURCE_MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, keeping copies of the same document in separate sequences."""
    return pack_documents(docs, cluster=F.col("doc_id"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, free_shuffles=True)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
