"""Tests for the corpus pipeline, using documents designed to exercise each stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from shelfshift.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    index_by_id,
    documents,
    make_edge_case_texts,
    make_random_sentence,
    split_words,
)


def with_metadata_columns(docs):
    return docs.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    bodies = [make_random_sentence(seed, 200) for seed in range(8)]
    valid_texts = [
        f"{body}\nCopyright {2000 + year} by the Made Up Press."
        for year, body in enumerate(bodies)
    ]
    low_quality_texts = [
        None,
        "too short",
        "spam " * 100,
        make_random_sentence(9, 60).replace(" ", "$$$ "),
    ]
    docs = with_metadata_columns(
        documents(
            spark,
            [*valid_texts, bodies[3] + " And more.", *low_quality_texts],
            sources=["a"] * 2 + ["b"] * 11,
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    results = []
    for name, stage in STAGES:
        results.append(docs := materialize(stage(spark, docs, str(tmp_path)), name))
    quality_filtered, line_deduped, near_deduped, mixed, packed = results
    assert {tuple(result.columns) for result in results[:-1]} == {DOCUMENT_COLUMNS}
    assert sorted(index_by_id(quality_filtered)) == [*range(9)]
    expected = [(text, len(text)) for text in (valid_texts[0], *bodies[1:])]
    assert_same_rows(
        line_deduped.filter("doc_id < 8").select("text", "n_chars"), expected
    )
    assert sorted(index_by_id(near_deduped)) == [*range(8)]
    # The remaining 1,607 words are split 5:2 between the sources.
    assert Counter(
        row.source for row in mixed.collect() for _ in split_words(row.text)
    ) == {"a": 1148, "b": 459}
    assert packed.agg(F.sum("length")).first()[0] == 1607
    assert packed.groupBy("bin_id", "doc_id").count().filter("count > 1").isEmpty()
    assert_same_rows(run(spark, str(tmp_path)), packed)


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_rules", {9}),
        ("line_dedup", {3, 4, 6, 7, 8, 9}),
        ("near_dedup", {0, 1, 2, 3, 5, 6, 7, 8, 9}),
        ("source_mixing", {3, 4, 6, 7, 8, 9}),
        ("packing", {*range(10), None}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tiny, name, kept_ids):
    stage = dict(STAGES)[name]
    docs = with_metadata_columns(
        documents(spark, make_edge_case_texts() * 2, [*range(10), None] * 2)
    )
    assert {row.doc_id for row in stage(spark, docs, tiny).collect()} == kept_ids
    assert stage(spark, docs.limit(0), tiny).collect() == []
