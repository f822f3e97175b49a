"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfshift.llm import queries
from shelfshift.llm.chosen_path import trees_for_recall
from shelfshift.llm.components import merge_components
from shelfshift.llm.corpus import read_table
from shelfshift.llm.leaf_comparison import ComparisonBudget, compare_leaves
from shelfshift.llm.near_dedup import (
    SimilarityOptions,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfshift.llm.shingles import build_sketches
from shelfshift.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_texts,
    make_random_sentence,
    split_words,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_dedup(texts: dict, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(LOWER_CASE))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + bool(words))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and labels[a] != labels[b]
            and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def replace_random_words(words: list[str], num_edits: int, rng: random.Random) -> str:
    edit_indices = rng.sample(range(len(words)), num_edits)
    return " ".join(
        f"new{rng.random()}" if index in edit_indices else word
        for index, word in enumerate(words)
    )


@pytest.mark.parametrize(
    "likeness", [SimilarityOptions(shingle_words=2, leaf_size=4), SimilarityOptions()]
)
def test_groups_match_brute_force_connected_components(spark, likeness):
    rng = random.Random(0)
    base_words = split_words(make_random_sentence(0, 120))
    unique_words = [f"w{i}" for i in range(400)]
    variants = [
        replace_random_words(base_words, rng.randint(1, 9), rng) for _ in range(120)
    ]
    overlapping_texts = [
        " ".join(unique_words[start : start + 100]) for start in range(0, 300, 8)
    ]
    boundary_texts = ["p q r s t u", "P Q R S T", "g h i j k", "g h i j"]
    texts = [
        *variants,
        *overlapping_texts,
        *boundary_texts,
        *make_edge_case_texts(),
        *variants[:5],
    ]
    corpus = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    groups = find_near_duplicate_groups(documents(spark, texts, corpus), likeness)
    assert_same_rows(groups, brute_force_near_dedup(corpus, likeness.shingle_words))


def test_report_finds_all_groups_when_bitmap_limit_is_exceeded(
    spark, tiny, monkeypatch
):
    monkeypatch.setattr("shelfshift.llm.corpus._MAX_BITMAP_WORDS", 0)
    corpus = dict(
        read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.near_duplicates(spark, tiny), brute_force_near_dedup(corpus, 2)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_random_sentence(0, 200)
    docs = documents(
        spark, [text, text, text + " more", text, None, None], ids=[1, 1, 2, None, 3, 4]
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted(row.doc_id for row in deduped.collect()) == [1, 3, 4]
    assert find_near_duplicate_groups(docs.limit(0)).collect() == []


def test_merges_components_with_edges_split_across_tasks(spark):
    members = spark.range(300).selectExpr("id AS doc_id", "id AS component")
    edges = spark.range(300).filter("id % 100 > 0").selectExpr("id", "id - 1 AS other")
    edges = materialize(edges.repartition(4), "links")
    groups = merge_components(members, edges, links_per_task=60).groupBy("component")
    id_ranges = groups.agg(F.min("doc_id"), F.max("doc_id")).drop("component")
    assert_same_rows(id_ranges, [(0, 99), (100, 199), (200, 299)])


def test_all_neighbours_of_main_component_member_become_candidates(spark):
    rng = random.Random(1)
    base_words = split_words(make_random_sentence(0, 120))
    texts = [
        *(replace_random_words(base_words, 5, rng) for _ in range(9)),
        " ".join(base_words),
    ]
    sketches = build_sketches(documents(spark, texts).select("doc_id", "text"), 2)
    leaf_exprs = ["1L AS node", "10 AS size", "9L AS main", "1 AS main_size"]
    members = sketches.selectExpr("doc_id", "doc_id AS component", *leaf_exprs)
    candidate_pairs = compare_leaves(
        members, sketches, 80, 128, ComparisonBudget(pairs=1, tiles=1)
    )
    assert_same_rows(
        candidate_pairs.filter("other_id = 9").select("doc_id"),
        [(doc_id,) for doc_id in range(9)],
    )


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        1
        == trees_for_recall(1.0, 0.999)
        < trees_for_recall(0.8, 0.9)
        < trees_for_recall(0.8, 0.999)
    )
    assert trees_for_recall(0.8, 0.999) < trees_for_recall(0.6, 0.999)


def test_corpus_sized_tables_are_not_broadcast(spark):
    rng = random.Random(1)
    base_words = split_words(make_random_sentence(1, 120))
    job_description = "near copies"
    texts = [(doc_id, replace_random_words(base_words, 1, rng)) for doc_id in range(12)]
    docs = materialize(spark.createDataFrame(texts, "doc_id long, text string"), "docs")
    spark.sparkContext.setJobDescription(job_description)
    try:
        assert {
            row.component_id
            for row in find_near_duplicate_groups(
                docs, SimilarityOptions(leaf_size=4)
            ).collect()
        } == {0}
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    runs = map(executions.apply, range(executions.size()))
    plans = [
        run.physicalPlanDescription()
        for run in runs
        if run.description() == job_description
    ]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
