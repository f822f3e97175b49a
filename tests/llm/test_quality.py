"""Tests for line labelling and document quality filtering."""

from itertools import pairwise, product

import numpy as np
import pytest

from shelfshift.llm import queries
from shelfshift.llm.chain_crf import ChainCrf
from shelfshift.llm.corpus import read_table
from shelfshift.llm.quality import (
    HEURISTIC_LINE_MODEL,
    fit_line_model,
    evaluate_quality,
    filter_by_quality,
)
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    index_by_id,
    documents,
    make_edge_case_texts,
    make_random_sentence,
    run_reference_sql,
)

NAVIGATION_TEXT = "Home | Shop | Deals | Basket | Account | Help | Jobs | Press | Terms | Privacy | Contact |"


def path_score(model, features, labels):
    return features @ model.weights @ labels + sum(
        model.transitions[step] for step in pairwise(labels)
    )


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_likelihood_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(6, 3))
    scores = {
        labels: path_score(model, features, labels)
        for labels in product((0, 1), repeat=6)
    }
    best_path = max(scores, key=scores.get)
    assert (
        tuple(model.decode(np.vstack([features, features]), np.array([0, 6, 6, 12])))
        == best_path * 2
    )

    loss, gradient = model.loss(features[None], np.array([best_path]))
    assert loss == pytest.approx(
        np.logaddexp.reduce([*scores.values()]) - scores[best_path]
    )
    delta = rng.normal(size=7) * 1e-7
    perturbed = ChainCrf(
        model.weights + delta[:3], model.transitions + delta[3:].reshape(2, 2)
    )
    assert perturbed.loss(features[None], np.array([best_path]))[
        0
    ] - loss == pytest.approx(gradient @ delta, rel=1e-3)


def test_text_statistics_match_reference_sql(spark, small):
    quality_df = queries.quality_verdicts(spark, small)
    assert_same_rows(
        quality_df.select(quality_df.columns[:7]),
        run_reference_sql(small, "text_statistics"),
    )


def test_edge_case_text_statistics_match_reference_sql(spark, tmp_path):
    docs = documents(
        spark,
        [
            *make_edge_case_texts(),
            "a\n a\na\n\n\na\r\n<b>&</b>",
            "1 2 3 4 5 6 7 8\n1 2 3 4 5 6 7 8 9",
        ],
    )
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    quality_df = evaluate_quality(docs)
    assert_same_rows(
        quality_df.select(quality_df.columns[:7]),
        run_reference_sql(tmp_path, "text_statistics"),
    )


def test_trained_model_generalises_to_held_out_documents(spark, small):
    docs = read_table(spark, small, "documents")
    labels = read_table(spark, small, "labels")
    model = fit_line_model(docs, labels.where("doc_id % 2 = 0"))
    assert not np.allclose(model.weights, HEURISTIC_LINE_MODEL.weights)
    quality_df = evaluate_quality(docs, model).where("NOT base_failed")
    held_out = quality_df.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([row.kept for row in held_out if row.quality == 1]) >= 0.99
    assert np.mean([row.kept for row in held_out if row.quality == 0]) <= 0.1

    page = "\n".join(
        [
            NAVIGATION_TEXT,
            "",
            make_random_sentence(1, 60),
            make_random_sentence(2, 60),
            "### 2020 *** %%% 404 &&&",
        ]
    )
    assert index_by_id(evaluate_quality(documents(spark, [page]), model))[
        0
    ].boilerplate_lines == [0, 4]


def test_ambiguous_line_is_classified_by_adjacent_lines(spark):
    texts = [
        "\n".join(
            [make_random_sentence(1, 40), "Read more", make_random_sentence(2, 40)]
        ),
        "\n".join([NAVIGATION_TEXT, "Read more", NAVIGATION_TEXT[::-1]]),
    ]
    article, menu = map(
        index_by_id(evaluate_quality(documents(spark, texts))).get, (0, 1)
    )
    assert (article.boilerplate_lines, article.content_share, article.kept) == (
        [],
        1.0,
        True,
    )
    assert (menu.boilerplate_lines, menu.base_failed, menu.kept) == (
        [0, 1, 2],
        False,
        False,
    )


def test_filter_preserves_duplicate_rows_and_all_columns(spark):
    docs = documents(
        spark,
        [
            make_random_sentence(1, 40),
            make_random_sentence(1, 40),
            make_random_sentence(2, 40),
            None,
            NAVIGATION_TEXT,
        ],
        ids=[1, 1, None, 2, 3],
    )
    assert_same_rows(
        filter_by_quality(docs), docs.where("doc_id = 1 OR doc_id IS NULL")
    )
    assert (
        filter_by_quality(docs.limit(0)).collect()
        == evaluate_quality(docs.limit(0)).collect()
        == []
    )


def test_falls_back_to_heuristic_model_without_usable_labels(spark):
    docs = documents(spark, [make_random_sentence(1, 40), None])
    labels = spark.createDataFrame(
        [(0, None), (1, 0), (None, 1)], "doc_id long, quality int"
    )
    assert (
        fit_line_model(docs, labels)
        is fit_line_model(docs.limit(0), labels.limit(0))
        is HEURISTIC_LINE_MODEL
    )
