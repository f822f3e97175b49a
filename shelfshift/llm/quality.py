"""Quality filtering with a conditional random field that labels each line as content or boilerplate.

A line is classified by its own features and its neighbours, so a short line counts as content within prose
but not within a menu. The fraction of content determines whether a document is kept.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.llm.arrays import (
    to_list_array,
    group_sums,
    offsets_to_group_ids,
    mark_run_starts,
    mix_hash64,
    window_hashes,
)
from shelfshift.llm.chain_crf import ChainCrf
from shelfshift.llm.corpus import (
    Batches,
    Columns,
    select_id_and_text,
    get_valid_labels,
    sample_labelled_docs,
    map_batches,
    iter_text_chunks,
)
from shelfshift.llm.words import WHITESPACE, TextBuffer, byte_class

REPEAT_WINDOW = 8

_SYMBOLS = byte_class(b"#*$%&|<>")
_EXCLAMATIONS = byte_class(b"!")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_DIGITS = byte_class(string.digits.encode())
_SENTENCE_ENDS = np.frombuffer(byte_class(b".?!\"')"), bool)
# Every character of a word has exactly one byte that is neither whitespace nor a UTF-8 continuation byte.
_CHARACTERS = byte_class(set(range(256)) - set(WHITESPACE) - set(range(0x80, 0xC0)))

# Line features and their weights before training. Positive weights favour the content label.
_PRIOR_WEIGHTS = {
    "constant": 0.0,
    "length": 3.0,
    "is_short": -1.5,
    "ends_sentence": 1.5,
    "symbols_per_word": -8.0,
    "exclamations_per_word": -5.0,
    "capital_share": -5.0,
    "digit_share": -4.0,
    "stutter_share": -6.0,
    "repeat_share": -2.0,
    "is_duplicate": -3.0,
}
HEURISTIC_LINE_MODEL = ChainCrf(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# Training sequences concatenate runs of lines from different documents to mimic a web page.
_RUN_LINES, _SEQUENCE_LINES = 3, 12


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


class _LineStats:
    """Statistics for each non-blank line. The lines of text ``i`` are the slice ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: TextBuffer) -> None:
        words = texts.words()
        line_offsets = np.concatenate(
            [[0], np.flatnonzero(texts.data == ord("\n")) + 1]
        )
        word_offsets = np.searchsorted(words.starts, line_offsets)
        nonblank_lines = np.flatnonzero(np.diff(word_offsets))
        self._texts = texts
        self._starts = line_offsets[nonblank_lines]
        self.bounds = np.searchsorted(self._starts, texts.bounds)
        self.owner = offsets_to_group_ids(self.bounds)
        self.number = (
            nonblank_lines - np.searchsorted(line_offsets, texts.bounds)[self.owner]
        )

        word_bounds = np.append(word_offsets[nonblank_lines], len(words.starts))
        hashes = texts.hashes(words.starts, words.ends)
        is_consecutive_repeat = ~mark_run_starts(hashes)
        is_consecutive_repeat[word_bounds[:-1]] = False
        self.words = np.diff(word_bounds)
        self.stutters = group_sums(is_consecutive_repeat, word_bounds)
        self.repeat_words = group_sums(
            _mark_repeated_windows(hashes, offsets_to_group_ids(words.bounds)),
            word_bounds,
        )
        self.characters, self.symbols = self._count(_CHARACTERS), self._count(_SYMBOLS)
        self.ends_sentence = _SENTENCE_ENDS[
            texts.data[words.ends[word_bounds[1:] - 1] - 1]
        ]
        keys = _text_scoped_keys(
            texts.hashes(self._starts, line_offsets[nonblank_lines + 1] - 1), self.owner
        )
        self.is_duplicate = np.ones(len(nonblank_lines), dtype=bool)
        self.is_duplicate[np.unique(keys, return_index=True)[1]] = False

    def _count(self, char_class: bytes) -> np.ndarray:
        return np.add.reduceat(
            self._texts.marks(char_class), self._starts, dtype=np.int32
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return group_sums(values, self.bounds)

    def features(self) -> np.ndarray:
        values = {
            "constant": np.ones(len(self.words)),
            "length": np.log1p(self.characters) / 6,
            "is_short": self.characters < 25,
            "ends_sentence": self.ends_sentence,
            "symbols_per_word": self.symbols / self.words,
            "exclamations_per_word": self._count(_EXCLAMATIONS) / self.words,
            "capital_share": self._count(_CAPITALS) / self.characters,
            "digit_share": self._count(_DIGITS) / self.characters,
            "stutter_share": self.stutters / self.words,
            "repeat_share": self.repeat_words / self.words,
            "is_duplicate": self.is_duplicate,
        }
        return np.column_stack([values[name] for name in _PRIOR_WEIGHTS]).clip(max=1)


def _text_scoped_keys(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Build keys that match only for equal hashes within the same text."""
    return hashes + mix_hash64(doc_indices.astype(np.uint64))


def _mark_repeated_windows(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    windows = window_hashes(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        doc_indices[: len(windows)] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    _, inverse, counts = np.unique(
        _text_scoped_keys(windows[starts], doc_indices[starts]),
        return_inverse=True,
        return_counts=True,
    )
    repeated_starts = starts[counts[inverse] > 1]
    is_repeated = np.zeros(len(hashes), dtype=bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return is_repeated


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 4000, max_lines: int = 24_000
) -> ChainCrf:
    """Train the line classifier on at most ``max_lines`` lines from at most ``max_docs`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``. Lines of high-quality documents (1) are labelled as content and
    those of low-quality ones (0) as boilerplate. Short documents are skipped, since they may be low quality for
    length alone. Null labels are ignored. Falls back to ``HEURISTIC_LINE_MODEL`` unless both classes are present.
    """

    def extract_examples(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            lines = _LineStats(TextBuffer(chunk["text"]))
            meets_min_words = (lines.per_text(lines.words) >= QualityRules.min_words)[
                lines.owner
            ]
            doc_indices = lines.owner[meets_min_words]
            features = lines.features()[meets_min_words]
            feature_vectors = to_list_array(
                features.ravel(), np.arange(len(features) + 1) * features.shape[1]
            )
            yield chunk["doc_id"].take(doc_indices), lines.number[
                meets_min_words
            ], chunk["label"].take(doc_indices), feature_vectors

    sample = sample_labelled_docs(docs, get_valid_labels(labels, "quality"), max_docs)
    examples = map_batches(
        sample,
        extract_examples,
        "doc_id long, line long, label int, features array<double>",
    )
    run_hash = F.xxhash64("doc_id", F.floor(F.col("line") / _RUN_LINES))
    table = examples.orderBy(run_hash, "line", "features").limit(max_lines).toArrow()
    table = table.slice(0, table.num_rows - table.num_rows % _SEQUENCE_LINES)
    targets = table["label"].to_numpy().reshape(-1, _SEQUENCE_LINES)
    if len(np.unique(targets)) < 2:
        return HEURISTIC_LINE_MODEL
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(*targets.shape, -1)
    )
    return HEURISTIC_LINE_MODEL.fitted(features, targets)


def evaluate_quality(
    docs: DataFrame,
    model: ChainCrf = HEURISTIC_LINE_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for each row of ``docs``, in one pass without a shuffle.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of
    an earlier line) and ``n_repeat_words`` (words in a repeated 8-word window); ``base_failed`` if the text is
    too short or too repetitive; ``kept``; ``content_share`` (the fraction of word characters in content lines);
    and ``boilerplate_lines`` (0-based line numbers).

    Null or blank text has all-zero counts and fails. Duplicate rows and rows with a null id are evaluated
    like any other. Extra columns are ignored, and empty input returns no rows.
    """

    def evaluate_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            yield chunk["doc_id"], *_evaluate_texts(
                TextBuffer(chunk["text"]), model, rules
            ).values()

    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    result_fields = "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
    return map_batches(
        select_id_and_text(docs),
        evaluate_batches,
        f"doc_id long, {count_fields}, {result_fields}",
    )


def filter_by_quality(
    docs: DataFrame,
    model: ChainCrf = HEURISTIC_LINE_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns and avoiding a shuffle."""

    def filter_batches(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            yield chunk.filter(
                _evaluate_texts(TextBuffer(chunk["text"]), model, rules)["kept"]
            )

    # Spark cannot pass columns with dots in their names to Python.
    renamed = docs.toDF(
        *(
            name if name == "text" else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    return renamed.mapInArrow(filter_batches, renamed.schema).toDF(*docs.columns)


def _evaluate_texts(
    texts: TextBuffer, model: ChainCrf, rules: QualityRules
) -> dict[str, np.ndarray]:
    lines = _LineStats(texts)
    is_content = model.decode(lines.features(), lines.bounds)
    n_words, n_chars, n_repeat_words = map(
        lines.per_text, (lines.words, lines.characters, lines.repeat_words)
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    content_share = lines.per_text(lines.characters * is_content) / n_chars.clip(min=1)
    boilerplate_indices = np.flatnonzero(~is_content)
    return {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": lines.per_text(lines.symbols),
        "n_dup_lines": lines.per_text(lines.is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": to_list_array(
            lines.number[boilerplate_indices],
            np.searchsorted(boilerplate_indices, lines.bounds),
        ),
    }
