"""Queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.llm.corpus import read_table
from shelfshift.llm.line_dedup import drop_template_lines
from shelfshift.llm.mixing import MixOptions, plan_mix
from shelfshift.llm.near_dedup import SimilarityOptions, find_near_duplicate_groups
from shelfshift.llm.neighbours import SearchOptions, find_nearest_neighbours
from shelfshift.llm.packing import pack_documents
from shelfshift.llm.quality import fit_line_model, evaluate_quality
from shelfshift.llm.substring_dedup import remove_repeated_words
from shelfshift.llm.suffix_dedup import remove_repeated_bytes
from shelfshift.llm.token_counts import count_tokens
from shelfshift.llm.toxicity import fit_and_score
from shelfshift.llm.vocabulary import read_vocabulary

SOURCE_MIX = MixOptions(weights=(5, 2, 1), volume=1.0, max_epochs=3)
TOXICITY_THRESHOLD = 0.7
VOCABULARY_FILE = "piece_bpe_32k.model"


def sql_definition(name: str) -> str:
    """Load the reference DuckDB SQL for a query's result, or for its model-independent part."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and pass/fail flag, using a line model trained on the quality labels."""
    docs = read_table(spark, data_dir, "documents")
    results = evaluate_quality(
        docs, fit_line_model(docs, read_table(spark, data_dir, "labels"))
    )
    with_counts = results.withColumn(
        "n_boilerplate_lines", F.size("boilerplate_lines").cast("long")
    )
    return with_counts.drop("boilerplate_lines")


def template_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines matching a recurring template, returning each document's text and removed line count."""
    return drop_template_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of the documents to measure accuracy."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    _, scores = fit_and_score(read_table(spark, data_dir, "documents"), train_labels)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows, returning per-document counts and a digest of the remaining text."""
    cleaned = remove_repeated_words(read_table(spark, data_dir, "documents"), window=20)
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, returning per-document counts and a digest of the remaining text."""
    cleaned = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=100
    )
    digest_expr = "sha2(kept, 256) AS kept_sha256"
    return cleaned.selectExpr(
        "doc_id", "n_bytes", "n_removed", "bigint(size(spans)) AS n_spans", digest_expr
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups, linking documents whose word bigrams have at least 80% Jaccard similarity."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityOptions(shingle_words=2, percent=80),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document placements in 2,048-word sequences, each with no duplicates and at most two pieces per source."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("text_hash")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens with a SentencePiece vocabulary, loaded from ``TOKENIZER_DIR`` by default."""
    vocabulary = read_vocabulary(
        model_file or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), SearchOptions(k=10)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document under ``SOURCE_MIX``."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)
