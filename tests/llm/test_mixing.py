"""Tests for source mixing: knapsack optimality against brute force, and per-source targets."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from chalkline.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    plan_mix,
)
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_text, table
from tests.support import rows

WEIGHTS = {"source": "string", "weight": "double"}


def collect_source_totals(plan):
    totals = plan.groupBy("source", "source_size", "target").agg(
        F.expr("sum(size * copies)")
    )
    return {source: metrics for source, *metrics in totals.collect()}


@pytest.mark.parametrize("seed", range(40))
def test_fit_budget_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.choice(60, 5, replace=False) * rng.choice([1, 1, 6, 401])
    counts = rng.integers(1, 5, 5)
    budget = int(rng.integers(lengths @ counts + 1))
    selected = fit_budget(lengths, counts, budget, rng)
    min_error = min(
        abs(lengths @ candidate - budget)
        for candidate in product(*map(range, counts + 1))
    )
    assert ((0 <= selected) & (selected <= counts)).all() and abs(
        lengths @ selected - budget
    ) == min_error


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize(
    "count, shortest, longest", [(8, 300_000, 2_500_000), (20, 50_000, 300_000)]
)
def test_fit_budget_is_optimal_for_very_long_documents(seed, count, shortest, longest):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(shortest, longest, count)
    subset_sums = np.zeros(1, np.int64)
    for length in lengths:
        subset_sums = np.r_[subset_sums, subset_sums + length]
    budget = int(rng.choice(subset_sums) if seed % 2 else rng.integers(lengths.sum()))
    selected = fit_budget(lengths, np.ones(count, np.int64), budget, rng)
    assert (
        set(selected) <= {0, 1}
        and abs(lengths @ selected - budget) == np.abs(subset_sums - budget).min()
    )


@pytest.mark.parametrize("lengths, miss", [([1000, 1001], 0), ([1000, 1], 499)])
def test_large_budget_that_needs_many_swaps_or_has_no_exact_fit(lengths, miss):
    counts = np.array([10**9, 10**9 if miss == 0 else 1])
    budget = 5 * 10**11 + 500
    selected = fit_budget(np.array(lengths), counts, budget, np.random.default_rng(0))
    assert abs(selected @ lengths - budget) == miss


def test_trillion_scale_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(20, 20_000)
    counts = 10**13 // lengths**2
    budget = int(lengths @ counts) * 3 // 10 + 1
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected == budget
    assert selected / counts == pytest.approx(0.3, abs=0.001)


def test_sources_meet_targets_with_upsampling_capped_at_three_epochs(spark, spread_out):
    rng = random.Random(0)
    sources = (
        ["B"] * 3 + ["a"] * 400 + ["z"] * 100 + ["é"] * 20 + ["😀"] * 90 + [None] * 60
    )
    records = [
        (n, make_text(n, rng.randint(0, 90)), None, name)
        for n, name in enumerate(sources)
    ]
    docs = make_documents(spark, records)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))

    sizes = Counter()
    for _, text, _, source in records:
        sizes[source] += len(plain.words(text))
    targets = plain.compute_mix_targets(sizes)
    assert targets["B"] == 3 * sizes["B"] and targets["é"] == 3 * sizes["é"]
    for source, (size, target, sampled_size) in collect_source_totals(plan).items():
        assert (size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(sampled_size - target) <= 0.5
    copy_ranges = plan.groupBy("source").agg(F.max("copies"), F.min("copies")).collect()
    assert all(
        max_copies <= min(3, min_copies + 1)
        for _, max_copies, min_copies in copy_ranges
    )


def test_sampling_depends_on_seed_but_not_row_order(spark):
    docs = make_documents(
        spark, [(n, make_text(n, 5 + n % 3), None, "a") for n in range(120)]
    )
    weights = table(spark, WEIGHTS, [("a", 1.0)])
    baseline, reordered, reseeded = (
        rows(mix_sources(input_df, weights, budget_share=0.5, seed=seed), "doc_id")
        for input_df, seed in (
            (docs, 1),
            (docs.orderBy(F.desc("text")).repartition(7), 1),
            (docs, 2),
        )
    )
    assert baseline == reordered != reseeded


def test_quota_can_select_a_subset_of_duplicate_rows(spark):
    docs = make_documents(
        spark, [(None, "one two", None, "a")] * 100 + [(1, "three", None, "b")] * 50
    )
    weights = table(spark, WEIGHTS, [("a", 3.0), ("b", 2.0)])
    mixed = mix_sources(docs, weights, budget_share=0.6)
    assert Counter(rows(mixed, "text")) == {("one two",): 45, ("three",): 60}


def test_plan_counts_edge_case_rows_and_gives_unweighted_sources_zero_target(spark):
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        (None, 1.0),
        ("ü", float("nan")),
        ("", -1.0),
        ("gone", 9.0),
    ]
    plan = plan_mix(
        make_documents(spark, EDGE_CASE_ROWS), table(spark, WEIGHTS, weights)
    )
    assert plan.count() == len(EDGE_CASE_ROWS)
    assert collect_source_totals(plan) == {
        "a": [240, 720.0, 720],
        "b": [150_240, 0.0, 0],
        "ü": [7, 0.0, 0],
        "": [1, 0.0, 0],
        None: [0, 0.0, 0],
    }


def test_supports_custom_size_column(spark):
    docs = make_documents(
        spark, [(1, "", None, "a", 700), (2, "", None, "a", 300), (3, "", None, "a")]
    )
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, [1]), budget_share=0.3, size=F.col("n_chars")
    )
    assert rows(mixed, "doc_id") == [(2,)]
