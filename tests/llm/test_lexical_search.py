"""Tests for presence-mask BM25 search, using brute-force scoring as the reference."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from chalkline.llm.lexical_search import Bm25, Postings, build_index, search
from tests.llm import plain
from tests.llm.corpus import (
    BENCHMARK,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_text,
    table,
    with_clashing_columns,
)
from tests.support import rows

TEXTS = [
    (n, make_text("hot", 25) if n % 3 == 0 else make_text(n, 5 + n % 90))
    for n in range(600, 0, -1)
]
ITEMS = [(n, make_text(f"item {n}", 3 + 9 * n)) for n in range(14)] + [
    (14, make_text("hot", 9).upper())
]


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain.ascii_lower(text)
    )


def brute_force_bm25(records, items, k=10, k1=8, b=75):
    docs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text, *_ in records
        if tokenize(text)
    ]
    total_tokens = sum(counts.total() for _, counts in docs)
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def score(query_tf, counts):
        norm = 100 - b + b * counts.total() * len(docs) // total_tokens
        return sum(
            query_tf[term] * idf[term] * (10**9 * tf // (1000 * tf + k1 * norm))
            for term, tf in counts.items()
        )

    results = []
    for item_id, text in items:
        query_tf = Counter(tokenize(text))
        scored = [
            (doc_id, value)
            for doc_id, counts in docs
            if (value := score(query_tf, counts))
        ]
        top_k = sorted(scored, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))[
            :k
        ]
        results += [(item_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    return Counter(results)


def run_search(spark, index, items, **options):
    return Counter(rows(search(index, table(spark, BENCHMARK, items), **options)))


def test_rankings_match_brute_force(spark):
    assert run_search(
        spark, build_index(make_documents(spark, TEXTS)), ITEMS
    ) == brute_force_bm25(TEXTS, ITEMS)


def test_custom_bm25_parameters_across_multiple_segments_and_query_blocks(
    spark, spread_out
):
    index = build_index(make_documents(spark, TEXTS), segment_bytes=6_000)
    assert index.count() > 20
    actual = run_search(spark, index, ITEMS, k=4, rule=Bm25(12, 40), block_bytes=5_000)
    assert actual == brute_force_bm25(TEXTS, ITEMS, 4, 12, 40)


def test_edge_case_documents_and_queries(spark):
    records = [
        *EDGE_CASE_ROWS,
        (None, "one"),
        (7, "One."),
        (8, "x" * 3_000_000),
        (9, "ka " * 70_000),
    ]
    items = [
        (1, "one"),
        (1, "one"),
        (None, "ka to ka"),
        (2, None),
        (3, ""),
        (4, "unheard-of"),
    ]
    items += [(5, LONG_TEXT), (6, "İ ß 😀 12345"), (7, "X" * 3_000_000)]
    index = build_index(
        with_clashing_columns(make_documents(spark, records)), segment_bytes=1 << 20
    )
    assert run_search(spark, index, items) == brute_force_bm25(records, items)


def test_term_in_every_document_scores_zero(spark):
    records = [(n, "common rare" if n == 5 else "common") for n in range(1_200)]
    items = [(1, "common"), (2, "common rare")]
    hits = run_search(spark, build_index(make_documents(spark, records)), items)
    assert [hit[:3] for hit in hits] == [(2, 1, 5)]


def test_persisted_index_supports_incremental_appends(spark, tmp_path):
    for batch in (TEXTS[:200], TEXTS[200:], []):
        build_index(make_documents(spark, batch)).write.mode("append").parquet(
            str(tmp_path)
        )
    index = spark.read.parquet(str(tmp_path))
    assert run_search(spark, index, ITEMS[:4]) == brute_force_bm25(TEXTS, ITEMS[:4])
    assert not run_search(spark, index, [])


@pytest.fixture
def postings():
    """Postings with term 0 in all 100 rows, term 1 in every tenth, and term 2 in rows 10 and 55."""
    posting_lists = [range(100), range(0, 100, 10), [10, 55]]
    term, row = np.array(
        [(term, row) for term, row_ids in enumerate(posting_lists) for row in row_ids]
    ).T
    return Postings(term, row, np.ones(len(term), np.int64), 100)


def test_rows_are_grouped_by_mask_in_descending_upper_bound_order(postings):
    row_ids, offsets, upper_bounds = postings.by_mask(
        np.arange(3), np.array([1, 10, 100]), 1
    )
    assert upper_bounds.tolist() == [111, 101, 11, 1] and offsets.tolist() == [
        0,
        1,
        2,
        11,
        100,
    ]
    assert row_ids[:2].tolist() == [10, 55] and set(row_ids[2:11]) == set(
        range(0, 100, 10)
    ) - {10}


def test_prunes_masks_with_upper_bound_below_kth_score(postings, monkeypatch):
    evaluated, original_scores = [], postings.scores

    def spy_scores(terms, factors, rows):
        evaluated.extend(rows.tolist())
        return original_scores(terms, factors, rows)

    monkeypatch.setattr(postings, "scores", spy_scores)
    row_ids, scores = postings.best(
        np.arange(3), np.array([1, 10, 100]), np.zeros(0, int), 1
    )
    assert (row_ids.tolist(), scores.tolist(), evaluated) == ([10], [111], [10, 55])
    row_ids, _ = postings.best(
        np.arange(3), np.array([1, 10, 100]), np.array([11, 11, 11]), 3
    )
    assert row_ids.tolist() == [10, 55, 0] and len(evaluated) == 2 + 11
