"""Test the source divergence audit against a dense source-by-term reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chalkline.llm import divergence
from chalkline.llm.terms import LETTERS, count_terms
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_text,
    with_clashing_columns,
)
from tests.support import rows


def tokenize(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", plain.ascii_lower(text))


def reference_divergence(records, min_documents=3, smoothing=1, top_terms=200):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in records:
        term_counts[lang or ""][source or ""].update(tokenize(text))
        doc_freqs[lang or ""].update(set(tokenize(text)))

    def build_profile(counts, vocabulary):
        total = sum(counts[term] + smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocabulary
        }

    results = []
    for lang, by_source in term_counts.items():
        vocabulary = [
            term for term, freq in doc_freqs[lang].items() if freq >= min_documents
        ]
        overall = build_profile(sum(by_source.values(), Counter()), vocabulary)
        profiles = {
            source: build_profile(counts, vocabulary)
            for source, counts in by_source.items()
        }
        for source, p in profiles.items():
            pair_scores = {
                other: sum((p[term] - q[term]) ** 2 // q[term] for term in vocabulary)
                for other, q in profiles.items()
                if other != source
            }
            term_scores = {
                term: (p[term] - overall[term]) ** 2 // overall[term]
                for term in vocabulary
                if by_source[source][term] and p[term] > overall[term]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranking = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )
                results += [
                    (lang, source, part, *e, n)
                    for n, e in enumerate(ranking[:limit], 1)
                ]
    return sorted(results)


def make_corpus_with_duplicates():
    """Build rows where a third share one text and others recur across sources and languages."""
    rng, records = random.Random(5), []
    for doc_id in range(240):
        lang = rng.choice(["north", "north", "south", "east"])
        text = (
            make_text("hot", 30)
            if doc_id % 3 == 0
            else make_text(rng.randrange(90), 40, lang)
        )
        text = text.title() if doc_id % 7 == 0 else text
        records.append((doc_id, text, lang, rng.choice("aabcde")))
    return records


@pytest.mark.parametrize(
    "settings", [{}, {"min_documents": 1, "smoothing": 4, "top_terms": 7}]
)
def test_audit_matches_dense_reference(spark, settings):
    records = make_corpus_with_duplicates()
    result = divergence.audit_sources(make_documents(spark, records), **settings)
    assert rows(result) == reference_divergence(records, **settings)


def test_audit_handles_edge_cases_and_column_collisions_without_broadcast(
    spark, spread_out
):
    records = EDGE_CASE_ROWS + make_corpus_with_duplicates()
    result = divergence.audit_sources(
        with_clashing_columns(make_documents(spark, records))
    )
    assert rows(result) == reference_divergence(records)


def test_empty_vocabulary_gives_zero_divergence_and_ties_use_byte_order(spark):
    records = [(1, "rare", "x", "😀"), (2, None, "x", "￿"), (3, "12 34", "x", None)]
    result = divergence.audit_sources(make_documents(spark, records)).filter(
        "source = ''"
    )
    assert rows(result, "rank", "part", "item", "value") == [
        (1, "pair", "￿", 0),
        (2, "pair", "😀", 0),
    ]


@pytest.mark.parametrize("limit", [-1, 1_000])
def test_deduplicates_identical_texts_per_language(spark, configure, limit):
    configure("spark.chalkline.maxBroadcastRows", limit)
    records = [(1, "same", "x", "a")] * 3 + [
        (2, "same", "x", "b"),
        (3, "same", "y", "a"),
    ]
    records += [(4, None, None, None), (5, "", "", ""), (6, "Same", "x", "a")]
    deduplicated = divergence.collapse_copies(make_documents(spark, records))
    assert sorted(
        (lang, text, dict(counts)) for lang, text, counts in deduplicated.collect()
    ) == [
        ("", "", {"": 2}),
        ("x", "Same", {"a": 1}),
        ("x", "same", {"a": 3, "b": 1}),
        ("y", "same", {"a": 1}),
    ]


def test_counts_in_the_trillions_do_not_lose_precision(spark, monkeypatch):
    records = [(1, "the the the of", "x", "a"), (2, "the of of", "x", "b")]
    docs = make_documents(spark, records)
    copy_count = 10**12
    counts_expr = f"array(struct(source, {copy_count}L AS copies)) AS holders"
    monkeypatch.setattr(
        divergence,
        "collapse_copies",
        lambda docs: docs.selectExpr("lang", "text", counts_expr),
    )
    p = [1 + 10**9 * (n * copy_count + 1) // (4 * copy_count + 2) for n in (3, 1)]
    q = [1 + 10**9 * (n * copy_count + 1) // (3 * copy_count + 2) for n in (1, 2)]
    result = divergence.audit_sources(docs).filter("part = 'pair' AND source = 'a'")
    assert rows(result, "value") == [(sum((a - b) ** 2 // b for a, b in zip(p, q)),)]


@given(st.lists(st.none() | st.text("aAbÉé😀 _1\x00\n")), st.integers(1, 30))
def test_term_counts_are_independent_of_chunk_size(texts, chunk_bytes):
    counts = count_terms(pa.array(texts, pa.string()), LETTERS, chunk_bytes)
    term_row_pairs = zip(
        counts.vocabulary.take(counts.term).to_pylist(), counts.row.tolist()
    )
    expected = Counter(
        (term, row) for row, text in enumerate(texts) for term in tokenize(text)
    )
    assert sorted(zip(term_row_pairs, counts.occurrences.tolist())) == sorted(
        expected.items()
    )
