"""Tests for sequence packing against a brute-force scan of all bins."""

from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfshift.llm import queries
from shelfshift.llm.packing import (
    PackingOptions,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tests.llm.made_up import (
    documents,
    make_edge_case_texts,
    make_random_sentence,
    split_words,
)


def assert_valid_packing(rows, options: PackingOptions) -> int:
    """Assert that each bin is contiguous and meets the capacity, cluster and source limits. Return the bin count."""
    pieces_by_bin = defaultdict(list)
    for row in sorted(
        (row for row in rows if row.length), key=lambda row: row.bin_offset
    ):
        pieces_by_bin[row.bin_id].append(row)
    for pieces in pieces_by_bin.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert (
            offsets == [piece.bin_offset for piece in pieces]
            and total_length <= options.capacity
        )
        assert len({piece.cluster for piece in pieces}) == len(pieces)
        assert (
            max(
                Counter(piece.source for piece in pieces if piece.source).values(),
                default=0,
            )
            <= options.per_source
        )
    return len(pieces_by_bin)


@given(
    st.lists(
        st.tuples(st.integers(1, 12), st.integers(-1, 3), st.integers(-1, 5)),
        min_size=1,
    ),
    st.integers(1, 3),
)
@settings(deadline=None)
def test_best_fit_selects_tightest_compatible_bin(pieces, per_source):
    bins, expected = [], []
    for length, source, cluster in pieces:
        candidates = [
            (20 - sum(piece[0] for piece in bin_pieces), bin_id)
            for bin_id, bin_pieces in enumerate([*bins, []])
            if sum(piece[1] == source >= 0 for piece in bin_pieces) < per_source
            and not any(piece[2] == cluster >= 0 for piece in bin_pieces)
        ]
        free_space, bin_id = min(
            candidate for candidate in candidates if candidate[0] >= length
        )
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((length, source, cluster))
        expected.append((bin_id, 20 - free_space))
    assert pack_best_fit(*zip(*pieces), PackingOptions(20, per_source)) == expected


def test_packs_entire_corpus_with_high_utilisation(spark, small):
    rows = queries.packed_documents(spark, small).collect()
    total_words = sum(
        len(split_words(row.text))
        for row in spark.read.parquet(f"{small}/documents.parquet").collect()
    )
    assert sum(row.length for row in rows) == total_words
    assert total_words / (assert_valid_packing(rows, PackingOptions()) * 2048) > 0.97


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark):
    texts = [
        *make_edge_case_texts(5000),
        *[make_random_sentence(1, 9)] * 40,
        *(make_random_sentence(seed, seed) for seed in range(1, 80)),
    ]
    ids = [None, *range(10), *[100] * 40, *range(200, 279)]
    docs = documents(
        spark, texts, ids, [("a", "a", "b", None)[(doc_id or 0) % 4] for doc_id in ids]
    )
    options = PackingOptions(capacity=64, per_source=1, shard_pieces=16)
    placements = pack_documents(docs, options)
    rows = placements.collect()
    sequences = assemble_sequences(docs, placements).collect()
    assert len(sequences) == assert_valid_packing(rows, options)
    assert sorted(row.copy for row in rows if row.doc_id == 100) == [*range(40)]
    assert [row.bin_id for row in rows if not row.length] == [None] * 4
    word_counts = Counter(
        word
        for sequence in sequences
        for text in sequence.texts
        for word in split_words(text)
    )
    assert word_counts == Counter(word for text in texts for word in split_words(text))
    assert pack_documents(docs.limit(0)).collect() == []
