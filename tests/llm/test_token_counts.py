"""Tests for token counts against the Hugging Face and SentencePiece unigram tokenizers."""

import os
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from shelfshift.llm import queries
from shelfshift.llm.corpus import read_table
from shelfshift.llm.token_counts import TokenCounter, count_tokens
from shelfshift.llm.vocabulary import Vocabulary, read_vocabulary
from tests.comparison import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_texts

# Appending this protobuf field to a model file sets its model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)


def reference_token_counts(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[int]:
    min_score = min(vocabulary.scores.values())
    fallback_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [
        *((piece, min_score) for piece in fallback_pieces),
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    return [
        len(tokenizer.encode(vocabulary.normalise(text or "")).ids) for text in texts
    ]


@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -4.0]),
        min_size=1,
    ),
    st.lists(st.text("aab  é😀", max_size=20), min_size=5),
    st.booleans(),
)
@settings(deadline=None, max_examples=300)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, texts, byte_fallback
):
    vocabulary = Vocabulary(scores, byte_fallback)
    assert [*map(TokenCounter(vocabulary), texts)] == reference_token_counts(
        vocabulary, texts
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert TokenCounter(Vocabulary(scores, add_prefix=False))("abcd") == 3


def test_counts_from_model_file_match_sentencepiece(model_file):
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=model_file.read_bytes() + UNIGRAM_MODEL_TYPE_PROTO
    )
    texts = [
        "Hello world, hello tokens.",
        "Größenwahn und Übermut",
        "line\nbreak",
        "smile🫠",
        "end ",
        "",
    ]
    assert [*map(TokenCounter(read_vocabulary(model_file)), texts)] == [
        *map(len, processor.encode(texts))
    ]


def test_corpus_token_counts_match_reference_tokenizer(spark, small, model_file):
    ids, texts = zip(
        *read_table(spark, small, "documents").select("doc_id", "text").collect()
    )
    expected = reference_token_counts(read_vocabulary(model_file), texts)
    assert_same_rows(queries.unigram_token_counts(spark, small), zip(ids, expected))


def test_edge_case_rows_are_counted_independently(spark, model_file):
    vocabulary = read_vocabulary(model_file)
    texts = make_edge_case_texts()
    ids = [None, *[7] * (len(texts) - 1)]
    docs = documents(spark, texts, ids)
    assert_same_rows(
        count_tokens(docs, vocabulary),
        zip(ids, reference_token_counts(vocabulary, texts)),
    )
    assert count_tokens(docs.limit(0), vocabulary).collect() == []
