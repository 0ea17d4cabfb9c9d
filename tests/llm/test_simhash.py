"""Tests for SimHash fingerprints, edges and connected components against brute force."""

import random

import numpy as np
import pytest

from chalkline.llm import components, simhash
from chalkline.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_roots,
    find_near_duplicate_groups,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    collect_sorted,
    make_text,
    table,
    make_documents_from_texts,
)
from tests.support import rows


def to_signed(values):
    return np.array(values, np.uint64).view(np.int64).tolist()


def canonicalize_labels(labels):
    """Replace each label with the index of its first occurrence."""
    first_indices = {}
    return [
        first_indices.setdefault(label, index) for index, label in enumerate(labels)
    ]


def test_fingerprints_and_components_match_brute_force(spark):
    base_words = make_text("base", 400).split()
    texts = [
        " ".join([*base_words[:n], "edit", *base_words[n + 1 :]])
        for n in range(0, 400, 9)
    ]
    texts += [make_text(n) for n in range(20)] + [
        text for _, text, *_ in EDGE_CASE_ROWS
    ]
    texts += ["A  b\tC", "a b c", "É", "é", "a b c d e", "x y z w x y z w"]
    actual = collect_sorted(
        find_near_duplicate_groups(make_documents_from_texts(spark, texts))
    )
    fingerprints = [plain.simhash(text) for text in texts]
    component_ids = plain.connected_components(fingerprints, 4)
    assert [row["fingerprint"] for row in actual] == to_signed(fingerprints)
    assert [row["component_id"] for row in actual] == component_ids
    assert [row["component_size"] for row in actual] == list(
        map(component_ids.count, component_ids)
    )
    assert len(set(component_ids)) < len(set(fingerprints))


# In the last case the segments are so short that every value is a hot key, which triggers refinement.
@pytest.mark.parametrize(
    ("distance", "tile_size"), [(0, 16), (1, 16), (4, 16), (5, 16), (14, 2)]
)
def test_components_are_exact_for_chains_dense_clusters_and_pairs_at_max_distance(
    spark, spread_out, distance, tile_size
):
    rng = random.Random(distance)

    def flip_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    values = [rng.getrandbits(64) for _ in range(300)] + [0, 2**63, 2**64 - 1]
    values += [flip_bits(value, distance + n % 2) for n, value in enumerate(values)]
    values += [
        flip_bits(values[0], rng.randint(0, 9), range(40, 64)) for _ in range(300)
    ]
    for _ in range(150):
        values.append(flip_bits(values[-1], distance))
    values = list(dict.fromkeys(values))

    input_df = table(
        spark, {"doc_id": "int", "fingerprint": "bigint"}, enumerate(to_signed(values))
    )
    actual = collect_sorted(find_fingerprint_roots(input_df, distance, tile_size))
    assert canonicalize_labels(
        row["root"] for row in actual
    ) == plain.connected_components(values, distance)


def test_dense_cluster_is_grouped_exactly_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    outliers = (sum(1 << bit for bit in rng.sample(range(21), 10)) for _ in range(200))
    values = [value << 42 for value in dict.fromkeys([*range(4096), *outliers])]
    original_verify = simhash._verified_links
    comparisons = []

    def spy_verify(tile_pairs, distance):
        pair_count_expr = "sum(size(left_members) * size(right_members))"
        comparisons.append(tile_pairs.selectExpr(pair_count_expr).first()[0])
        return original_verify(tile_pairs, distance)

    monkeypatch.setattr(simhash, "_verified_links", spy_verify)
    input_df = table(
        spark, {"doc_id": "int", "fingerprint": "bigint"}, enumerate(values)
    )
    actual = collect_sorted(find_fingerprint_roots(input_df, 4, tile_size=16))
    assert canonicalize_labels(
        row["root"] for row in actual
    ) == plain.connected_components(values, 4)
    # The cluster's n fingerprints share two segments, so checking all pairs in both would take n^2 comparisons.
    assert len(comparisons) > 1 and sum(comparisons) < len(values) ** 2 / 5


def test_path_and_star_graphs_are_contracted_across_tasks_and_chunks(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(components, "CHUNK_LINKS", 50)
    edges = [(n, n + 1) for n in range(1999)] + [(-1, -n) for n in range(2, 1001)]
    directed_edges = (
        components.spanning_edges(*np.array(edge)[:, None]) for edge in edges
    )
    edge_rows = [(int(nodes[0]), int(parents[0])) for nodes, parents in directed_edges]
    roots = components.find_component_roots(
        table(spark, {"node": "bigint", "parent": "bigint"}, edge_rows)
    )
    assert sorted(size for _, size in roots.groupBy("root").count().collect()) == [
        999,
        1999,
    ]


def test_deduplication_keeps_one_row_per_group_regardless_of_ids(spark, spread_out):
    hot_key_rows = [(5000 - n, make_text("hot")) for n in range(300)] + [
        (None, make_text("hot"))
    ]
    deduplicated = drop_near_duplicates(
        make_documents(
            spark, [*EDGE_CASE_ROWS, *hot_key_rows, (None, make_text("no id"))]
        )
    )
    ids = [doc_id for (doc_id,) in rows(deduplicated, "doc_id")]
    assert ids == [None, -906, 900, 903, 903, 904, 905, 907, 4701]
