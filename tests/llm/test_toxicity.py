"""Tests for weakly supervised toxicity scoring. The abusive sentences are synthetic test data."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfshift.llm import queries
from shelfshift.llm.corpus import read_table
from shelfshift.llm.label_model import STRONG, UNLABELLED, fit_label_model
from shelfshift.llm.toxicity import fit_and_score, score_toxicity
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    index_by_id,
    documents,
    make_edge_case_texts,
    make_random_sentence,
)

TOXIC_TEXT = "Shut up, you are an IDIOT and a stupid loser, pathetic scum."


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    recalls = np.array([0.9, 0.7, 0.6, 0.8, 0.5])
    false_positive_rates = np.array([0.02, 0.01, 0.05, 0.03, 0.1])
    fired = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], recalls, false_positive_rates
    )
    votes, counts = np.unique(
        np.column_stack([fired, fired[:, 4]]) * STRONG, axis=0, return_counts=True
    )
    model = fit_label_model(votes, counts, np.full(len(votes), UNLABELLED))
    assert model.label_shares[1] == pytest.approx(0.2, abs=0.01)
    assert model.accuracies[:5, 1, STRONG] == pytest.approx(recalls, abs=0.03)
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 4]
    correlated, independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]]) * STRONG
    )
    assert correlated < 0.05 and independent > 0.9


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives, flagged, toxic = df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / flagged >= 0.95 and true_positives / toxic >= 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, tiny, tmp_path):
    labels = pq.read_table(f"{tiny}/labels.parquet").to_pandas()
    labels["toxic"] ^= np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels["doc_id"]]
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    texts = pq.read_table(f"{tiny}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, tiny),
    )


def test_fixed_labelling_functions_detect_toxicity_without_labels(spark):
    texts = [
        make_random_sentence(seed, 60) + f" {TOXIC_TEXT}" * (seed < 20)
        for seed in range(120)
    ] + make_edge_case_texts()
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id long, toxic int")
    model, scores = fit_and_score(documents(spark, texts), labels)
    assert {doc_id: row.score > 0.7 for doc_id, row in index_by_id(scores).items()} == {
        i: i < 20 for i in range(len(texts))
    }

    unseen_docs = documents(
        spark,
        [f"{make_random_sentence(1, 50_000)} «{TOXIC_TEXT}»", None, "", ""],
        ids=[None, 1, 1, 1],
    )
    toxic_suffix_score, *empty_scores = (
        row.score for row in score_toxicity(unseen_docs, model).collect()
    )
    assert (
        toxic_suffix_score > 0.5
        and empty_scores[0] == empty_scores[1] == empty_scores[2] < 0.1
    )


def test_empty_corpus_returns_no_scores(spark):
    labels = spark.createDataFrame([(0, 1), (0, 0)], "doc_id long, toxic int")
    assert fit_and_score(documents(spark, []), labels)[1].collect() == []
