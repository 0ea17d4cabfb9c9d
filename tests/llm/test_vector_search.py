"""Test histogram-based top-k selection against a brute-force sort of all inner products."""

import numpy as np
import pytest

from chalkline.llm import vector_search
from chalkline.llm.vector_search import quantise, top_k
from tests.llm.corpus import table, with_clashing_columns
from tests.support import rows

VECTORS = {"vec_id": "bigint", "vector": "array<bigint>"}
MAX_INT64 = 2**63 - 1


def brute_force_top_k(queries, candidates, k):
    def filter_valid(records):
        return [
            (n, v)
            for n, v in records
            if n is not None and v is not None and None not in v
        ]

    results = []
    for query_id, query in filter_valid(queries):
        scores = [
            (
                vec_id,
                max(
                    -MAX_INT64,
                    min(MAX_INT64, sum(a * b for a, b in zip(query, vector))),
                ),
            )
            for vec_id, vector in filter_valid(candidates)
            if vec_id != query_id
        ]
        top_matches = sorted(scores, key=lambda entry: (-entry[1], entry[0]))[:k]
        results += [
            (query_id, rank, *entry) for rank, entry in enumerate(top_matches, 1)
        ]
    return sorted(results)


def random_vectors(count, dim, magnitude):
    rng = np.random.default_rng(count)
    values = rng.integers(-magnitude, magnitude + 1, (count, dim)).tolist()
    return list(zip((rng.permutation(count) - 20).tolist(), values))


def assert_matches_brute_force(spark, queries, candidates, k, **options):
    input_dfs = (
        with_clashing_columns(table(spark, VECTORS, records))
        for records in (queries, candidates)
    )
    assert rows(top_k(*input_dfs, k, **options)) == brute_force_top_k(
        queries, candidates, k
    )


def test_top_k_across_multiple_query_and_candidate_batches(spark):
    vectors = random_vectors(3_500, 4, 200)
    assert_matches_brute_force(spark, vectors[:300], vectors, 5)


def test_top_k_with_few_bins_and_small_blocks_takes_multiple_rounds(
    spark, spread_out, monkeypatch
):
    rounds = []
    original_next_intervals = vector_search._next_intervals
    monkeypatch.setattr(
        vector_search,
        "_next_intervals",
        lambda histograms: rounds.append(1) or original_next_intervals(histograms),
    )
    vectors = random_vectors(150, 6, 6)
    assert_matches_brute_force(
        spark, vectors[:30], vectors, 7, bins=4, block_bytes=1_500
    )
    assert len(rounds) >= 3


def test_duplicate_vectors_break_ties_by_id_with_bounded_intermediate_rows(
    spark, monkeypatch
):
    row_counts = []
    original_map_tiles = vector_search.map_tiles

    def map_tiles_spy(*args):
        row_counts.append(original_map_tiles(*args).count())
        return original_map_tiles(*args)

    monkeypatch.setattr(vector_search, "map_tiles", map_tiles_spy)
    vectors = [
        (n, [3, 3, 3] if n % 3 == 0 else v) for n, v in random_vectors(4_000, 3, 2)
    ]
    assert_matches_brute_force(spark, vectors[:20], vectors, 5)
    assert max(row_counts) <= 3 * 20 * 5


def test_edge_case_rows_with_fewer_than_k_candidates(spark):
    vectors = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-1, -2, 7]),
        (3, []),
        (4, [0, 0]),
        (2, [5]),
    ]
    vectors += [(None, [9, 9]), (5, None), (6, [9, None]), (-7, [-4, -4])]
    assert_matches_brute_force(spark, vectors, vectors, 20)


@pytest.mark.parametrize("magnitude", [2**20, 2**29, 2**62])
def test_large_components_stay_exact_or_saturate(spark, magnitude):
    near_duplicates = [(100 + n, [magnitude, magnitude - 1, n % 3]) for n in range(6)]
    vectors = near_duplicates + random_vectors(20, 3, magnitude)
    assert_matches_brute_force(spark, vectors[:9], vectors, 3)


def test_empty_inputs_and_self_match_return_no_rows(spark):
    assert_matches_brute_force(spark, [], [(1, [1])], 3)
    assert_matches_brute_force(spark, [(1, [1])], [], 3)
    assert_matches_brute_force(spark, [(1, [1])], [(1, [1])], 3)


def test_quantise_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0039],
        [],
        None,
        [1.0, None],
        [np.nan],
        [np.inf],
        [-np.inf],
        [3e38],
    ]
    embeddings = table(
        spark, {"vec_id": "bigint", "embedding": "array<float>"}, enumerate(vectors)
    )
    assert rows(quantise(embeddings)) == [(0, [128, -1, 0]), (1, []), (7, [MAX_INT64])]
