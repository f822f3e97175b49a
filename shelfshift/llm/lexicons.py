"""Lexicons for the toxicity voters: fixed word lists and patterns, and terms learned from labelled examples."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.llm.arrays import (
    generate_odd_constants,
    offsets_to_group_ids,
    find_sorted_positions,
    mix_hash64,
    window_hashes,
)
from shelfshift.llm.corpus import Batches, Columns, map_batches, iter_text_chunks
from shelfshift.llm.shingles import build_shingle_sets
from shelfshift.llm.words import TextBuffer, byte_class
from shelfshift.scratch import materialize

# Common abusive words by kind, in English and then in German, French and Spanish.
WORD_LISTS = {
    "insults": "buffoon clown cretin dimwit dumb fool idiot idiots imbecile jerk loser losers moron morons stupid",
    "degrading": "disgusting filth garbage parasite pathetic scum scumbag subhuman trash vermin vile worthless",
    "profanity": "arsehole asshole bastard bitch bullshit dickhead fuck fucker fucking motherfucker shit wanker",
    "german": "abschaum arschloch drecksau dummkopf hurensohn mistkerl scheiße schwachkopf trottel versager vollidiot",
    "french": "abruti connard connasse crétin débile enfoiré imbécile merde ordure putain salaud salope",
    "spanish": "asqueroso cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo puta",
}
# Abusive phrases, as RE2 patterns over lower-case text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:an? |so |such an? )?(?:idiot|loser|moron|pathetic|stupid|worthless)\b",
    "threats": r"\b(?:i|we)(?:'ll| will) (?:beat|destroy|hurt|kill) you\b|\b(?:drop dead|go die|kill yourself)\b",
    "hostility": r"\b(?:go to hell|i hate you|nobody likes you|screw you|shut up)\b",
    "masked_words": r"\b(?:a\$\$|b[*!1]tch|f[*#@]+c?k|id[!1][o0]t|m[o0]r0n|sh[*!1]t|stup[!1]d)",
}

# A term is a word, a bigram, or a stem: a prefix of this many bytes, which matches a word's inflections.
STEM_BYTES = (4, 5, 6, 7, 8)
TERM_KINDS = ("word", "word_pair", *(f"stem_{size}" for size in STEM_BYTES))

_LETTERS = byte_class(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)
_WIDE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_STEM_FACTORS = generate_odd_constants(len(STEM_BYTES), seed=2)
_FILTER_BITS = 20
# Per-document cap on both a term's count and the number of top terms selected of each kind.
_MAX_PER_DOCUMENT = 3
# A term is learned only if it is this many times as frequent in toxic text as in other text.
_MIN_LIFT = 10
# Approximate bytes of text per distinct term, used to estimate the vocabulary size.
_BYTES_PER_TERM = 20


def fold(column: pa.Array) -> pa.Array:
    """Lower-case the texts, replacing nulls with empty strings."""
    return pc.utf8_lower(column.fill_null(""))


class Terms:
    """Hashed terms of lower-cased texts. Repeated words are deduplicated within each text.

    ``by_kind`` holds the keys and their text indices for each of the ``TERM_KINDS``. ``heads`` holds the words'
    leading bytes.
    """

    def __init__(self, lowercased: pa.Array) -> None:
        texts = TextBuffer(
            pc.replace_substring_regex(lowercased, _WIDE_PUNCTUATION, " ")
        )
        words = texts.words(_LETTERS)
        hashes = texts.hashes(words.starts, words.ends)
        text_ids = offsets_to_group_ids(words.bounds)
        self.n_words = np.diff(words.bounds)
        word_idx = _deduplicate_per_text(hashes, text_ids)
        bigrams = window_hashes(hashes, 2)
        bigram_idx = _deduplicate_per_text(bigrams, text_ids[:-1])
        bigram_idx = bigram_idx[text_ids[bigram_idx] == text_ids[bigram_idx + 1]]
        self.by_kind = [
            (hashes[word_idx], text_ids[word_idx]),
            (bigrams[bigram_idx], text_ids[bigram_idx]),
        ]
        self.heads = texts.leading_bytes(
            words.starts[word_idx], (words.ends - words.starts)[word_idx]
        )
        self.by_kind += [
            (keys, self.by_kind[0][1][rows])
            for keys, rows in _iter_stem_keys(self.heads)
        ]


def _iter_stem_keys(prefixes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem size, yield the stem keys and row indices of the words that are long enough.

    ``prefixes`` holds the first eight bytes of each word.
    """
    for size, factor in zip(STEM_BYTES, _STEM_FACTORS):
        rows = np.flatnonzero(prefixes >= 1 << 8 * (size - 1))
        yield (prefixes[rows] & (1 << 8 * size) - 1) * factor, rows


def _deduplicate_per_text(keys: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    keys = keys + mix_hash64(text_ids.astype(np.uint64))
    order = keys.argsort()
    return order[np.diff(keys[order], prepend=~keys[order[:1]]) != 0]


@dataclass(frozen=True)
class Lexicons:
    """The sorted ``keys`` of all known terms, with a membership matrix ``members[term, lexicon]`` over ``names``."""

    names: tuple[str, ...]
    keys: np.ndarray
    members: np.ndarray


class TermIndex:
    """Term lookup over sorted keys, with a prefilter on their high bits that rejects nearly all unknown terms."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        self._maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._maybe[keys >> 64 - _FILTER_BITS] = True

    def __call__(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term index of each match, sorted by text, then term."""
        keys, text_ids = map(np.concatenate, zip(*terms.by_kind))
        candidates = np.flatnonzero(
            self._maybe[(keys >> 64 - _FILTER_BITS).view(np.int64)]
        )
        term_ids = find_sorted_positions(self._keys, keys[candidates])
        text_ids = text_ids[candidates]
        order = np.lexsort((term_ids, text_ids))
        order = order[term_ids[order] >= 0]
        return text_ids[order], term_ids[order]


def learn_lexicons(sample: DataFrame, max_terms: int = 16_384) -> Lexicons:
    """Build lexicons from the ``WORD_LISTS``, plus a learned lexicon for each of the ``TERM_KINDS``.

    ``sample`` comes from ``sample_labelled_docs``. Up to ``max_terms`` terms significantly associated with
    label 1 are learned. A kind's lexicon contains those that rank among the top-scoring terms of at least
    two toxic examples. A final lexicon, ``learned_any``, contains every learned term.
    """
    sample = _deduplicate_sample(materialize(sample, "sample"))
    ranked_terms = _select_discriminative_terms(sample, max_terms)
    order = ranked_terms["key"].to_numpy().view(np.uint64).argsort()
    learned_keys = ranked_terms["key"].to_numpy().view(np.uint64)[order]
    kinds = ranked_terms["kind"].to_numpy()[order]

    def select_top_terms(batches: Batches) -> Iterator[Columns]:
        lookup = TermIndex(learned_keys)
        for chunk in iter_text_chunks(batches):
            text_ids, term_ids = np.unique(lookup(Terms(fold(chunk["text"]))), axis=1)
            group_ids = text_ids * len(TERM_KINDS) + kinds[term_ids]
            group_ids, term_ids = np.array([group_ids, term_ids])[
                :, np.lexsort((order[term_ids], group_ids))
            ]
            yield [
                term_ids[
                    np.arange(len(term_ids)) - np.searchsorted(group_ids, group_ids)
                    < _MAX_PER_DOCUMENT
                ]
            ]

    term_counts = (
        map_batches(sample.filter("label = 1"), select_top_terms, "term long")
        .groupBy("term")
        .count()
    )
    selected = term_counts.filter("count > 1").toArrow()["term"].to_numpy()
    lexicons = {
        name: Terms(pa.array([words])).by_kind[0][0]
        for name, words in WORD_LISTS.items()
    }
    lexicons |= {
        f"learned_{name}": learned_keys[selected[kinds[selected] == kind]]
        for kind, name in enumerate(TERM_KINDS)
    }
    lexicons["learned_any"] = learned_keys
    keys = np.unique(np.concatenate([*lexicons.values()]))
    return Lexicons(
        tuple(lexicons),
        keys,
        np.column_stack([np.isin(keys, members) for members in lexicons.values()]),
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one example per minimum shingle hash, so that rare words in heavily duplicated text do not look predictive."""
    representatives = (
        build_shingle_sets(sample, 5)
        .groupBy(F.array_min("shingles"))
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return materialize(
        sample.join(representatives.select("doc_id"), "doc_id", "left_semi"),
        "sample",
        free_shuffles=True,
    )


def _select_discriminative_terms(sample: DataFrame, limit: int) -> pa.Table:
    """Return the ``key`` and ``kind`` of terms associated with label 1, by descending log-likelihood ratio.

    A larger vocabulary produces more false positives, so the significance threshold grows with the sample size.
    Words with a significant stem are a much smaller candidate set, and need less evidence.
    """

    def count_terms(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches, 1 << 22):
            is_toxic = chunk["label"].to_numpy() == 1
            terms = Terms(fold(chunk["text"]))
            for kind, (keys, text_ids) in enumerate(terms.by_kind):
                keys, term_ids = np.unique(keys, return_inverse=True)
                prefixes = np.zeros_like(keys)
                prefixes[term_ids] = terms.heads if TERM_KINDS[kind] == "word" else 0
                term_text_keys, hits = np.unique(
                    term_ids * len(is_toxic) + text_ids, return_counts=True
                )
                term_ids, toxic_mask = (
                    term_text_keys // len(is_toxic),
                    is_toxic[term_text_keys % len(is_toxic)],
                )
                hits = hits.clip(max=_MAX_PER_DOCUMENT)
                sums = (
                    np.bincount(term_ids, weights, len(keys))
                    for weights in (toxic_mask, hits * toxic_mask, hits * ~toxic_mask)
                )
                yield keys.view(np.int64), np.full(len(keys), kind), prefixes.view(
                    np.int64
                ), *sums

    bytes_by_label = dict(
        sample.groupBy("label")
        .agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)))
        .collect()
    )
    toxic_bytes = bytes_by_label.get(1, 0) + 1
    total_bytes = sum(bytes_by_label.values()) + 2
    schema = (
        "key long, kind int, head long, toxic_docs double, toxic double, clean double"
    )
    counts = map_batches(sample, count_terms, schema)
    counts = counts.groupBy("key", "kind", "head").agg(
        *(F.sum(name).alias(name) for name in counts.columns[3:])
    )
    score_expr = " + ".join(
        f"if({hits} > 0, {hits} * ln({hits} / ((toxic + clean) * {fraction}D)), 0)"
        for hits, fraction in (
            ("toxic", toxic_bytes / total_bytes),
            ("clean", 1 - toxic_bytes / total_bytes),
        )
    )
    exceeds_min_lift = (
        f"toxic / {toxic_bytes} > {_MIN_LIFT} * clean / {total_bytes - toxic_bytes}"
    )
    scored = counts.filter(f"toxic_docs > 1 AND {exceeds_min_lift}").withColumn(
        "strength", F.expr(score_expr)
    )
    terms = scored.orderBy(F.desc("strength"), "key").limit(limit).toArrow()

    is_significant = terms["strength"].to_numpy() > math.log(
        total_bytes / _BYTES_PER_TERM + 1
    )
    significant_keys = terms["key"].to_numpy().view(np.uint64)[is_significant]
    for stems, rows in _iter_stem_keys(terms["head"].to_numpy().view(np.uint64)):
        is_significant[rows] |= np.isin(stems, significant_keys)
    return terms.filter(is_significant)
