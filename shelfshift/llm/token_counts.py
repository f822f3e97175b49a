"""Token counting under a unigram model, using a Viterbi pass that does not materialize the tokens."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.llm.corpus import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    iter_text_chunks,
)
from shelfshift.llm.vocabulary import SPACE_MARKER, Vocabulary

# Unigram tokenizers score an unknown character this far below their lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_REMEMBERED_WORDS = 1 << 18
_LONGEST_REMEMBERED = 64


class TokenCounter:
    """Counts the tokens of the best-scoring segmentation.

    As in unigram tokenizers, ties between paths to a position go to the path with the longer final
    piece. Scores are accumulated in double precision.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        # If no piece spans a word and the next space, every path splits there, so per-word counts can be summed.
        is_separable = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocabulary.scores
        )
        word_pattern = f"{SPACE_MARKER}*+[^{SPACE_MARKER}]+|{SPACE_MARKER}+"
        self._segments = re.compile(
            word_pattern
            if is_separable and SPACE_MARKER in vocabulary.scores
            else "(?s).+"
        ).findall
        self._remembered = lru_cache(_REMEMBERED_WORDS)(self._best_count)

    def __call__(self, text: str | None) -> int:
        segments = self._segments(self._vocabulary.normalise(text or ""))
        count_cached = self._remembered
        count_uncached = self._best_count
        return sum(
            [
                (
                    count_cached(part)
                    if len(part) <= _LONGEST_REMEMBERED
                    else count_uncached(part)
                )
                for part in segments
            ]
        )

    def _best_count(self, text: str) -> int:
        """Return the Viterbi path's token count, tracking the best score and count at each position.

        Matches are ordered by end position, longest first.
        """
        scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_ends: set[int] = set()
        resolved_pos = 0
        for last_pos, (length, score) in self._pieces.iter(text):
            if resolved_pos < last_pos:
                self._step_over_unknown(
                    text, range(resolved_pos, last_pos), scores, counts, unknown_ends
                )
            end = last_pos + 1
            score += scores[end - length]
            if score > scores[end]:
                scores[end], counts[end] = score, counts[end - length] + 1
            resolved_pos = end if length == 1 else last_pos
        if resolved_pos < len(text):
            self._step_over_unknown(
                text, range(resolved_pos, len(text)), scores, counts, unknown_ends
            )
        return counts[-1]

    def _step_over_unknown(
        self,
        text: str,
        positions: range,
        scores: list[float],
        counts: list[int],
        unknown_ends: set[int],
    ) -> None:
        """Update the best paths with unknown-token edges for the out-of-vocabulary characters at ``positions``."""
        for pos in positions:
            score = scores[pos] + self._unknown_score
            if score > scores[pos + 1]:
                n_tokens = (
                    len(text[pos].encode())
                    if self._vocabulary.byte_fallback
                    else pos not in unknown_ends
                )
                scores[pos + 1], counts[pos + 1] = score, counts[pos] + n_tokens
                unknown_ends.add(pos + 1)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, excluding special tokens, in one pass without a shuffle.

    Null or empty text has 0 tokens, and invalid UTF-8 bytes count as replacement characters.
    Duplicate rows and rows with a null id are counted normally, extra columns are ignored, and empty
    input yields no rows.
    """

    def count_batch_tokens(batches: Batches) -> Iterator[Columns]:
        counter = TokenCounter(vocabulary)
        for chunk in iter_text_chunks(batches):
            yield chunk["doc_id"], [counter(text) for text in chunk["text"].to_pylist()]

    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    return map_batches(texts, count_batch_tokens, "doc_id long, n_tokens long")
