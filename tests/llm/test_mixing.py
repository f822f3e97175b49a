"""Tests for source mixing against hand-computed targets."""

import re
from collections import Counter

import pytest

from shelfshift.llm.mixing import MixOptions, mix_documents, plan_mix
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_texts,
    make_random_sentence,
    split_words,
)


def corpus(spark, words_per_source: dict):
    """Build a corpus of ten-word documents with the given total word count per source."""
    sources = [
        source
        for source, num_words in words_per_source.items()
        for _ in range(num_words // 10)
    ]
    return documents(
        spark,
        [make_random_sentence(seed, 10) for seed in range(len(sources))],
        sources=sources,
    )


def totals(plan) -> dict:
    return {
        row.source: row[1:]
        for row in plan.groupBy("source", "target").sum("taken").collect()
    }


def test_redistributes_excess_budget_of_capped_sources_by_weight(spark, as_if_large):
    # In code-point order the weights are 5, 2, 1, 5. Of the 2,000-word budget, "B" is capped at 30. The null
    # source's share then rises from 769 to 1,231 and is capped at 900. The remaining 1,070 are split 2:1.
    docs = corpus(spark, {"a": 1000, None: 300, "é": 690, "B": 10})
    plan = plan_mix(docs, MixOptions((5, 2, 1)))
    uncapped_totals = {
        "a": (pytest.approx(2140 / 3), 713),
        "é": (pytest.approx(1070 / 3), 357),
    }
    assert totals(plan) == {"B": (30, 30), None: (900, 900), **uncapped_totals}
    assert Counter(row.taken for row in plan.where("source = 'a'").collect()) == {
        10: 71,
        3: 1,
        0: 28,
    }


def test_sampling_is_deterministic_and_depends_on_seed(spark):
    docs = corpus(spark, {"a": 900, "b": 100})
    options = MixOptions({"a": 1}, volume=0.5)
    plan = plan_mix(docs, options)
    assert totals(plan) == {"a": (500, 500), "b": (0, 0)}
    assert_same_rows(plan, plan_mix(docs.repartition(5), options))
    assert set(plan.collect()) != set(
        plan_mix(docs, MixOptions({"a": 1}, volume=0.5, seed=1)).collect()
    )
    assert not re.search("Arrow|Python|Pandas", plan._jdf.queryExecution().toString())


def test_mix_matches_word_budget_exactly(spark):
    docs = corpus(spark, {"a": 40, "b": 130})
    mixed = mix_documents(docs.unionByName(docs), MixOptions((1, 1)))
    assert mixed.columns == docs.columns
    texts = dict(docs.select("doc_id", "text").collect())
    word_counts = Counter()
    for row in mixed.collect():
        assert texts[row.doc_id].startswith(row.text)
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {"a": 85, "b": 85}


def test_counts_edge_case_rows_individually(spark):
    texts = make_edge_case_texts()
    ids = [None, *[7] * (len(texts) - 1)]
    sources = ["wordless"] * 3 + ["web"] * (len(texts) - 3)
    docs = documents(spark, texts, ids, sources)
    sizes = [len(split_words(text)) for text in texts]
    plan = plan_mix(docs, MixOptions((5, 2), volume=10)).select(
        "doc_id", "size", "taken"
    )
    assert_same_rows(
        plan, [(doc_id, size, 3 * size) for doc_id, size in zip(ids, sizes)]
    )
    assert plan_mix(docs.limit(0), MixOptions((1,))).collect() == []
