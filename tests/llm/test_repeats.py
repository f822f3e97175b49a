"""Tests for word- and byte-level substring deduplication against a brute-force sliding window reference."""

import os
import random
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfshift.llm import queries
from shelfshift.llm.pieces import PartitionOptions, WindowOptions
from shelfshift.llm.substring_dedup import remove_repeated_words
from shelfshift.llm.suffix_array import (
    build_lcp_array,
    merge_sorted,
    build_suffix_array,
)
from shelfshift.llm.suffix_automaton import build_automaton, matching_statistics
from shelfshift.llm.suffix_dedup import remove_repeated_bytes
from shelfshift.llm.words import TextBuffer
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    index_by_id,
    documents,
    make_edge_case_texts,
    make_random_sentence,
    run_reference_sql,
    split_words,
)

# Force many small buckets and shards, with a low threshold for treating an anchor as a hot key.
SMALL_SHARD_BALANCE = PartitionOptions(
    bucket_bytes=20_000, shard_bytes=3000, sample_share=0.5, sample_floor=0, crowd=3
)
short_byte_strings = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"abababababab"]), max_size=60
).map(b"".join)


def brute_force_removed_positions(
    sequences: dict, window_size: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        removed[doc_id] = set()
        for start in range(len(sequence) - window_size + 1):
            if (window := sequence[start : start + window_size]) in seen:
                removed[doc_id].update(range(start, start + window_size))
            seen.add(window)
    return removed


def make_overlapping_corpus() -> dict[int, str | None]:
    """Build a corpus of overlapping, duplicate and edge-case texts, keyed by random positive and negative IDs."""
    rng = random.Random(1)
    passages = [split_words(make_random_sentence(seed, 90)) for seed in range(4)]
    texts = make_edge_case_texts()
    for seed in range(100, 180):
        words = split_words(make_random_sentence(seed, rng.randint(1, 30)))
        for passage in rng.choices(passages, k=rng.randint(0, 3)):
            start = rng.randrange(70)
            words += [
                *passage[start : start + rng.randint(12, 50)],
                f"edit{rng.randrange(4)}",
            ]
        texts.append(rng.choice([" ", " ", "\n", " \t"]).join(words))
    texts += texts[-3:] * 4
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@given(short_byte_strings, st.integers(1, 40))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    suffix_array = build_suffix_array(text)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, suffix_array, limit).tolist() == expected_lcp


def test_merge_sorted_keeps_first_occurrence_of_duplicates():
    strings = np.array(
        [b"b\0", b"dd", b"\xfff", b"aa", b"b\0", b"b\1", b"\xfff", b"\xffg"]
    )
    strings = strings.view(np.uint8).reshape(-1, 2)
    assert merge_sorted(strings, np.arange(3), np.arange(3, 8)).tolist() == [
        3,
        0,
        5,
        1,
        2,
        7,
    ]


@given(short_byte_strings, short_byte_strings, st.integers(0, 80))
@settings(deadline=None)
def test_matching_statistics_return_longest_matches_in_reference_prefix(
    reference, text, prefix_length
):
    text, prefix = text[:60], reference[:prefix_length]
    longest = [
        max(size for size in range(end + 1) if text[end - size : end] in prefix)
        for end in range(len(text) + 1)
    ]
    assert (
        matching_statistics(build_automaton(reference), text, repeat(prefix_length))
        == longest[1:]
    )


@pytest.mark.parametrize(
    "window, balance, broadcast",
    [
        (20, PartitionOptions(), 8192),
        (20, SMALL_SHARD_BALANCE, 0),
        (6, SMALL_SHARD_BALANCE, 150),
    ],
)
def test_word_deduplication_matches_brute_force(spark, window, balance, broadcast):
    corpus = make_overlapping_corpus()
    words = {doc_id: tuple(split_words(text)) for doc_id, text in corpus.items()}
    result = index_by_id(
        remove_repeated_words(
            documents(spark, [*corpus.values()], corpus), window, balance, broadcast
        )
    )
    assert result.keys() == corpus.keys()
    for doc_id, removed in brute_force_removed_positions(words, window).items():
        row = result[doc_id]
        assert (row.n_words, row.n_removed) == (len(words[doc_id]), len(removed))
        assert split_words(row.text) == [
            word for pos, word in enumerate(words[doc_id]) if pos not in removed
        ]
        assert removed or row.text == (corpus[doc_id] or "")


@pytest.mark.parametrize(
    "length, balance",
    [(100, PartitionOptions()), (100, SMALL_SHARD_BALANCE), (23, SMALL_SHARD_BALANCE)],
)
def test_byte_deduplication_matches_brute_force(spark, length, balance):
    corpus = make_overlapping_corpus()
    encoded = {doc_id: (text or "").encode() for doc_id, text in corpus.items()}
    result = index_by_id(
        remove_repeated_bytes(
            documents(spark, [*corpus.values()], corpus), length, balance
        )
    )
    assert result.keys() == corpus.keys()
    for doc_id, removed in brute_force_removed_positions(encoded, length).items():
        row = result[doc_id]
        assert (row.n_bytes, row.n_removed) == (len(encoded[doc_id]), len(removed))
        assert row.kept == bytes(
            byte for pos, byte in enumerate(encoded[doc_id]) if pos not in removed
        )
        assert [span.start for span in row.spans] == sorted(
            pos for pos in removed if pos - 1 not in removed
        )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_deduplicates_by_doc_id_and_handles_empty_input(spark, remove):
    text = make_random_sentence(0, 80)
    docs = documents(spark, [text, text, "a lesser version", text], ids=[1, 1, 1, None])
    assert [
        (row.doc_id, row.n_removed, len(row[1]) > 100) for row in remove(docs).collect()
    ] == [(1, 0, True)]
    assert remove(docs.limit(0)).collect() == []


def test_hot_anchor_is_split_across_keys():
    texts = TextBuffer(
        pa.array(
            [
                f"{make_random_sentence(seed, 30)} {make_random_sentence(-1000, 14)} {make_random_sentence(seed + 500, 30)}"
                for seed in range(300)
            ]
        )
    )
    window_options = WindowOptions(20, of_words=True)
    anchor_counts = Counter(window_options.cut(texts).anchors.tolist())
    hot_anchors = np.array(
        sorted(anchor for anchor, count in anchor_counts.items() if count > 20)
    )
    assert max(anchor_counts.values()) > 200
    assert (
        max(Counter(window_options.cut(texts, hot_anchors).anchors.tolist()).values())
        <= 20
    )


def test_repeated_word_removal_matches_reference_sql(spark, small):
    assert_same_rows(
        queries.repeated_word_removal(spark, small),
        run_reference_sql(small, "repeated_word_removal"),
    )
