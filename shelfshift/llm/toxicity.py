"""Toxicity scoring with weak supervision.

Lexicons and patterns act as labelling functions (voters) on each text. A ``label_model`` estimates their
accuracies and correlations from the votes across the corpus, and combines the votes into a probabilistic
label. A logistic regression is trained on these posterior labels. It also uses individual terms and text
length as features, so it can generalise beyond the voters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.llm.arrays import to_list_array
from shelfshift.llm.corpus import (
    Batches,
    Columns,
    select_id_and_text,
    get_valid_labels,
    sample_labelled_docs,
    map_batches,
    iter_text_chunks,
)
from shelfshift.llm.fitting import sigmoid, minimise
from shelfshift.llm.label_model import (
    SILENT,
    STRONG,
    UNLABELLED,
    WEAK,
    LabelModel,
    fit_label_model,
)
from shelfshift.llm.lexicons import (
    PATTERNS,
    Lexicons,
    TermIndex,
    Terms,
    fold,
    learn_lexicons,
)
from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize

# A strong vote requires at least two hits and at most this many words per hit.
_STRONG_SPACING = 500
# Smoothing term added to the word count, so one hit in a very short text does not inflate the hit rate.
_SHORT_TEXT = 50
# L2 penalties. Term features are numerous and sparse, so they are regularised more than voter features.
_VOTER_STIFFNESS, _TERM_STIFFNESS = 0.1, 1.0
# Sample weight of a posterior label relative to a ground-truth label.
_POSTERIOR_WEIGHT = 0.25


@dataclass(frozen=True)
class TrainingOptions:
    """Row limits per training step: ``lexicon_docs`` labelled texts, and ``classifier_docs`` labelled or not."""

    lexicon_docs: int = 12_000
    classifier_docs: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with its linear classifier ``weights``. Voters are ordered ``lexicons``, then ``PATTERNS``."""

    lexicons: Lexicons
    label_model: LabelModel
    weights: np.ndarray


def fit_and_score(
    docs: DataFrame, labels: DataFrame, options: TrainingOptions = TrainingOptions()
) -> tuple[ToxicityModel, DataFrame]:
    """Train a model on the corpus and return it with the scores that ``score_toxicity`` would produce.

    ``labels`` has ``doc_id`` and ``toxic`` for any number of documents; null labels are ignored. With no
    labels, only the fixed word lists and patterns supervise the classifier.
    """
    docs = _repair_utf8(docs)
    labels = get_valid_labels(labels, "toxic")
    lexicons = learn_lexicons(sample_labelled_docs(docs, labels, options.lexicon_docs))
    evidence = materialize(_extract_evidence(docs, lexicons), "evidence")
    labelled = skew_join(evidence, labels, ["doc_id"], "left").fillna(
        UNLABELLED, "label"
    )

    # Rows with identical votes are equivalent to the label model, so a few counts summarise the whole corpus.
    vote_counts = (
        labelled.groupBy("votes", "label").count().orderBy("votes", "label").toArrow()
    )
    n_voters = len(lexicons.names) + len(PATTERNS)
    votes = _lists_to_matrix(vote_counts["votes"], n_voters)
    label_model = fit_label_model(
        votes, vote_counts["count"].to_numpy(), vote_counts["label"].to_numpy()
    )

    examples = (
        labelled.orderBy(F.xxhash64("doc_id"), "n_words", "terms")
        .limit(options.classifier_docs)
        .toArrow()
    )
    y_true = examples["label"].to_numpy()
    targets = np.where(
        y_true == UNLABELLED,
        label_model.posterior(_lists_to_matrix(examples["votes"], n_voters)),
        y_true,
    )
    sample_weights = np.where(y_true == UNLABELLED, _POSTERIOR_WEIGHT, 1.0)
    model = ToxicityModel(
        lexicons,
        label_model,
        _fit_classifier(_Features(examples, lexicons), targets, sample_weights),
    )
    return model, _score_evidence(evidence, model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on that row's full text.

    Null text is treated as empty. Duplicate rows and rows with a null id are scored normally,
    extra columns are ignored, and empty input yields no rows.
    """
    return _score_evidence(_extract_evidence(_repair_utf8(docs), model.lexicons), model)


def _repair_utf8(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))


def _extract_evidence(docs: DataFrame, lexicons: Lexicons) -> DataFrame:
    """Extract each text's known ``terms`` and its per-voter ``hits`` and ``votes``."""

    def extract_batch_evidence(batches: Batches) -> Iterator[Columns]:
        term_index = TermIndex(lexicons.keys)
        for chunk in iter_text_chunks(batches, 1 << 20):
            normalised = fold(chunk["text"])
            terms = Terms(normalised)
            doc_indices, term_ids = term_index(terms)
            lexicon_hits = np.zeros(
                (chunk.num_rows, len(lexicons.names)), dtype=np.int32
            )
            np.add.at(lexicon_hits, doc_indices, lexicons.members[term_ids])
            hits = np.column_stack([lexicon_hits, _count_pattern_hits(normalised)])
            is_strong = (hits > 1) & (hits * _STRONG_SPACING >= terms.n_words[:, None])
            votes = np.select([is_strong, hits > 0], [STRONG, WEAK], SILENT)
            rows = np.arange(chunk.num_rows + 1)
            per_voter = (
                to_list_array(values.ravel(), rows * hits.shape[1])
                for values in (hits, votes)
            )
            yield chunk["doc_id"], terms.n_words, to_list_array(
                term_ids, np.searchsorted(doc_indices, rows)
            ), *per_voter

    schema = "doc_id long, n_words long, terms array<int>, hits array<int>, votes array<byte>"
    return map_batches(docs, extract_batch_evidence, schema)


def _count_pattern_hits(normalised: pa.Array) -> np.ndarray:
    hits = np.zeros((len(normalised), len(PATTERNS)), dtype=np.int64)
    matching_rows = np.flatnonzero(
        pc.match_substring_regex(normalised, "|".join(PATTERNS.values()))
    )
    for pattern_index, pattern in enumerate(
        PATTERNS.values() if len(matching_rows) else ()
    ):
        hits[matching_rows, pattern_index] = pc.count_substring_regex(
            normalised.take(matching_rows), pattern
        )
    return hits


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


class _Features:
    """The feature matrix: a dense block for text length and voter hits, then a sparse block for terms."""

    def __init__(self, evidence: pa.Table | pa.RecordBatch, lexicons: Lexicons) -> None:
        hits = _lists_to_matrix(evidence["hits"], len(lexicons.names) + len(PATTERNS))
        length = (
            evidence["n_words"].to_numpy()[:, None] + _SHORT_TEXT
        ) / _STRONG_SPACING
        self._dense = np.column_stack(
            [
                np.ones(len(hits)),
                np.log(length),
                np.log1p(hits),
                np.log1p(hits / length),
            ]
        )
        coords = [
            pc.list_parent_indices(evidence["terms"]).to_numpy(),
            pc.list_flatten(evidence["terms"]).to_numpy(),
        ]
        (self._rows, self._terms), counts = np.unique(
            coords, axis=1, return_counts=True
        )
        self._values = np.log1p(counts) + np.log1p(counts / length[self._rows, 0])
        self.stiffness = np.repeat(
            [_VOTER_STIFFNESS, _TERM_STIFFNESS],
            [self._dense.shape[1], len(lexicons.keys)],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, sparse_weights = np.split(weights, [self._dense.shape[1]])
        sparse_product = np.bincount(
            self._rows, self._values * sparse_weights[self._terms], len(self._dense)
        )
        return (self._dense * dense_weights).sum(axis=1) + sparse_product

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        n_terms = len(self.stiffness) - self._dense.shape[1]
        sparse_product = np.bincount(
            self._terms, self._values * values[self._rows], n_terms
        )
        return np.concatenate([values @ self._dense, sparse_product])


def _fit_classifier(
    features: _Features, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features.times(weights)
        l2_gradient = features.stiffness * weights
        loss = (
            sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + l2_gradient @ weights / 2
        )
        return (
            loss,
            features.transposed_times(sample_weights * (sigmoid(log_odds) - targets))
            + l2_gradient,
        )

    return minimise(loss_and_gradient, np.zeros(len(features.stiffness)), steps=300)


def _score_evidence(evidence: DataFrame, model: ToxicityModel) -> DataFrame:
    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["doc_id"], sigmoid(
                _Features(batch, model.lexicons).times(model.weights)
            )

    return map_batches(
        evidence.drop("votes"), score_batches, "doc_id long, score double"
    )
