"""Tests for template-based line deduplication. All names and addresses are synthetic."""

import math
import re
from collections import Counter, defaultdict

from shelfshift.llm import queries
from shelfshift.llm.corpus import read_table
from shelfshift.llm.line_dedup import (
    TemplateTreeOptions,
    drop_template_lines,
    find_recurring_lines,
)
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    index_by_id,
    documents,
    make_edge_case_texts,
    make_random_sentence,
    split_words,
)


def brute_force_line_dedup(
    texts: dict, options: TemplateTreeOptions = TemplateTreeOptions()
) -> list[tuple]:
    lines = {
        doc_id: [] if text is None else text.split("\n")
        for doc_id, text in texts.items()
    }
    leaves = defaultdict(dict)
    lines_by_template = defaultdict(set)
    for doc_id in lines:
        for line_no, line in enumerate(lines[doc_id]):
            if tokens := [
                "<*>" if re.search("[0-9@]|://", token) else token
                for token in split_words(line)
            ]:
                leaves[len(tokens), *tokens[: options.leading_tokens]][
                    doc_id, line_no
                ] = tokens
    for leaf in leaves.values():
        support = Counter(
            field for tokens in leaf.values() for field in enumerate(tokens)
        )
        for line_key, tokens in leaf.items():
            token_counts = [support[field] for field in enumerate(tokens)]
            threshold = sorted(token_counts)[
                -math.ceil(len(tokens) * options.constant_percent / 100)
            ]
            if threshold >= options.min_docs:
                lines_by_template[
                    tuple(
                        token if 2 * count > threshold else "<*>"
                        for token, count in zip(tokens, token_counts)
                    )
                ].add(line_key)
    recurring = [
        line_keys
        for line_keys in lines_by_template.values()
        if len(dict(line_keys)) >= options.min_docs
    ]
    dropped_keys = {
        line_key
        for line_keys in recurring
        for line_key in line_keys
        if line_key[0] > min(line_keys)[0]
    }
    kept_lines = {
        doc_id: [
            line
            for line_no, line in enumerate(lines[doc_id])
            if (doc_id, line_no) not in dropped_keys
        ]
        for doc_id in lines
    }
    return [
        (
            i,
            text and "\n".join(kept_lines[i]),
            len(lines[i]),
            len(lines[i]) - len(kept_lines[i]),
        )
        for i, text in texts.items()
    ]


def test_variable_fields_become_wildcards(spark):
    names = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo"]
    footers = [
        f"This page was edited by {name} on 2020-01-0{day}  at noon"
        for day, name in enumerate(names)
    ]
    bodies = [make_random_sentence(seed, 30) for seed in range(6)]
    same_leaf_line = "This page was left blank for no reason we know"
    docs = documents(
        spark,
        [
            *(f"{body}\n\n{footer}" for body, footer in zip(bodies, footers)),
            same_leaf_line,
        ],
    )
    template = "This page was edited by <*> on <*> at noon"
    assert_same_rows(
        find_recurring_lines(docs), [(doc_id, 2, template, 6, 0) for doc_id in range(6)]
    )

    cleaned = index_by_id(drop_template_lines(docs, keep_first=False))
    assert [cleaned[doc_id].text for doc_id in range(7)] == [
        *(f"{body}\n" for body in bodies),
        same_leaf_line,
    ]


def test_handles_edge_case_texts_and_lines_below_min_docs(spark):
    texts = [
        *make_edge_case_texts(),
        *["Rare words\n" * 9] * 4,
        *["Write to a@example.com\n"] * 5,
        *["All of it"] * 6,
    ]
    docs = documents(spark, texts)
    cleaned = drop_template_lines(docs)
    expected = brute_force_line_dedup(dict(enumerate(texts)))
    assert_same_rows(cleaned.select("doc_id", "text", "n_lines", "n_dropped"), expected)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    assert cleaned.selectExpr("sum(n_dropped)", "min(row)", "min(lines)").first()[
        :
    ] == (4 + 5, "extra", "extra")


def test_cleans_very_long_document_with_downstream_filter(spark):
    docs = documents(spark, ["Page 1"] * 4 + ["Page 2\n\n" * 50_000 + "The end"])
    (row,) = drop_template_lines(docs).filter("text LIKE '%end'").collect()
    assert (row.text, row.n_dropped) == ("\n" * 50_000 + "The end", 50_000)


def test_deduplicates_rows_and_handles_empty_input(spark):
    docs = documents(spark, ["The same line"] * 7, ids=[1] * 6 + [None])
    assert_same_rows(
        drop_template_lines(docs).select("doc_id", "text"), [(1, "The same line")]
    )
    assert drop_template_lines(docs.limit(0)).collect() == []


def test_matches_brute_force_on_corpus(spark, small):
    corpus = dict(
        read_table(spark, small, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.template_free_texts(spark, small), brute_force_line_dedup(corpus)
    )
