"""Mix sources to target weights by sampling whole documents to fill each source's token budget.

Each source is first repeated for as many full passes as fit in its target. Filling the remaining
budget is a subset-sum problem, solved on document counts per exact length: n tokens span at most
sqrt(2n) distinct lengths. The solution gives a quota per length, and a seeded ordering determines
which documents are sampled. Document text is read twice but not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.llm.columns import (
    lookup_join,
    unused_column_name,
    with_struct_fields,
    word_count,
)
from chalkline.operators.ordered import global_index
from chalkline.runtime import checkpoint, checkpoint_with_metric

# Initial bound on the knapsack's partial sums, in tokens, and its growth factor per retry.
_FIRST_REACH, _REACH_GROWTH = 1 << 12, 8


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = checkpoint(
        docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    )
    ranked, _ = global_index(sources, ["unnamed", "source"], "rank")
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("rank") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (the row's count in the mix).

    ``weights`` has the columns ``source`` and ``weight``. The budget is ``budget_share`` of all
    tokens, split across sources by weight. Each target is capped at ``max_repeats`` times its
    source's size, and the excess is redistributed to the other sources by weight. ``size`` is a
    document's token count and defaults to its word count.

    Null is treated as a regular source, and sources without a positive weight get no budget. Empty
    documents get one copy per full pass of their source. Duplicate rows count separately and may
    get different numbers of copies. If whole documents cannot meet a target exactly, the closest
    achievable total is used. The result depends on the seed but not on row order.
    """
    planned = _build_plan(docs, weights, budget_share, max_repeats, seed, size)
    plan_col = unused_column_name(docs)
    unpacked = planned.select("row.*", F.col("plan").alias(plan_col))
    return with_struct_fields(unpacked, F.col(plan_col)).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return each input row unchanged, repeated as many times as ``plan_mix`` specifies."""
    planned = _build_plan(docs, weights, budget_share, max_repeats, seed, size)
    return planned.select(
        "row", F.explode(F.expr("array_repeat(0, plan.copies)"))
    ).select("row.*")


def allocate_source_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target``, computed from ``source_size`` and ``weight`` by water-filling.

    Each iteration splits the budget left by capped sources among the uncapped ones, until no more
    sources reach their cap.
    """
    level, prev_capped_count = 0.0, None
    cap = F.col("source_size") * max_repeats
    while True:
        is_capped = F.col("weight") * level >= cap
        total_tokens, capped_count, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = max(
            level, (budget_share * total_tokens - capped_tokens) / uncapped_weight
        )
        prev_capped_count = capped_count


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the number of documents to select per length to match the token budget.

    Most of the budget is allocated proportionally, preserving the source's length distribution. A
    knapsack search then closes the gap by adding and removing documents. The search bound grows
    until the budget is met or every useful swap is covered, so the total is as close as possible.
    """
    selected = np.zeros_like(counts)
    remaining = budget
    while (
        eligible := (counts - selected) * ((0 < lengths) & (lengths <= remaining))
    ).any():
        selected += _allocate_proportionally(
            lengths, eligible, min(remaining, int(lengths @ eligible)), rng
        )
        remaining = budget - int(lengths @ selected)

    # An optimal swap can be ordered so that its running sum stays within two document lengths of
    # the budget and never repeats a value. It therefore moves at most 4 * max_length documents.
    length_gcd = max(1, int(np.gcd.reduce(lengths)))
    max_length = int(lengths.max(initial=0)) // length_gcd
    max_bound = min(4 * max_length * max_length, int(lengths @ counts) // length_gcd)
    bound = max(_FIRST_REACH, 2 * remaining // length_gcd + 1)
    while True:
        deltas = _solve_knapsack(
            lengths // length_gcd,
            counts - selected,
            selected,
            remaining / length_gcd,
            bound,
            rng,
        )
        if 2 * abs(lengths @ deltas - remaining) <= length_gcd or bound >= max_bound:
            return selected + deltas
        bound *= _REACH_GROWTH


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of each length, using randomised rounding within the budget."""
    expected = counts * (budget / max(1, lengths @ counts))
    selected = expected.astype(np.int64)
    remaining = budget - int(lengths @ selected)
    fractional_indices = np.flatnonzero(expected > selected)
    fractions = (expected - selected)[fractional_indices]
    draws = rng.random(len(fractional_indices))
    for length_idx in fractional_indices[
        np.argsort(draws / (1 - draws) * (1 - fractions) / fractions)
    ]:
        if lengths[length_idx] <= remaining:
            selected[length_idx] += 1
            remaining -= lengths[length_idx]
    return selected


def _solve_knapsack(
    lengths: np.ndarray,
    unselected: np.ndarray,
    selected: np.ndarray,
    gap: float,
    bound: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the count deltas that best close ``gap``, keeping partial sums within ``bound``.

    Uses binary splitting: any delta is a sum of bundles of 1, 2, 4, ... documents. Only reachable
    sums are stored, so a few very long documents need little memory.
    """
    bundles = []
    for length_idx in np.flatnonzero(lengths):
        for sign, available in (
            (1, unselected[length_idx]),
            (-1, selected[length_idx]),
        ):
            remaining = min(available, bound // lengths[length_idx])
            size = 1
            while remaining > 0:
                bundles.append((length_idx, sign * min(size, remaining)))
                remaining, size = remaining - size, 2 * size

    sums = np.zeros(1, np.int64)
    last_bundle = np.zeros(1, np.int32)
    for bundle_idx in rng.permutation(len(bundles)):
        if round(gap) in sums:
            break
        length_idx, size = bundles[bundle_idx]
        candidate_sums = sums + size * lengths[length_idx]
        candidate_sums = candidate_sums[np.abs(candidate_sums) <= bound]
        insert_positions = np.searchsorted(sums, candidate_sums)
        is_new = sums.take(insert_positions, mode="clip") != candidate_sums
        sums = np.insert(sums, insert_positions[is_new], candidate_sums[is_new])
        last_bundle = np.insert(last_bundle, insert_positions[is_new], bundle_idx)

    total = sums[np.abs(sums - gap).argmin()]
    deltas = np.zeros_like(selected)
    while total:
        length_idx, size = bundles[last_bundle[np.searchsorted(sums, total)]]
        deltas[length_idx] += size
        total -= size * lengths[length_idx]
    return deltas


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_repeats: int,
    seed: int,
    size: Column | None,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its sampling plan in a ``plan`` struct."""
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "The budget cannot be negative, and a document must be allowed once"
        )
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("source"),
        F.greatest(word_count() if size is None else size.cast("long"), F.lit(0)).alias(
            "size"
        ),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
    )
    ranked = _rank_rows(rows.drop("row"))
    quotas = _allocate_quotas(
        _length_counts(ranked), weights, budget_share, max_repeats, seed
    )
    cutoffs, has_cutoff_ties = checkpoint_with_metric(
        _sampling_cutoffs(ranked, quotas), "bool_or(splits_repeats)"
    )
    joined, cutoff_col = lookup_join(
        rows, cutoffs, source=F.col("source"), size=F.col("size")
    )
    joined = joined.withColumnRenamed(cutoff_col, "cut")

    def select_plan(df: DataFrame, extra_copy_condition: str) -> DataFrame:
        copies = f"cut.passes + IF({extra_copy_condition}, 1, 0) AS copies"
        return df.selectExpr(
            "row", f"struct(size, cut.source_size, cut.target, {copies}) plan"
        )

    if not has_cutoff_ties:
        return select_plan(joined, "lot <= cut.last_lot")
    # Duplicate rows share a sampling hash, so a cutoff that falls among them needs a rank tiebreak.
    tied = _rank_rows(joined.filter("cut.splits_repeats"))
    tied, counts_col = lookup_join(
        tied, _length_counts(tied), source=F.col("source"), size=F.col("size")
    )
    return select_plan(
        joined.filter("NOT cut.splits_repeats"), "lot <= cut.last_lot"
    ).union(select_plan(tied, f"place - {counts_col}.first_place < cut.quota"))


def _rank_rows(rows: DataFrame) -> DataFrame:
    """Add ``place``, the global rank by source, size and sampling hash (``lot``).

    Rows with a frequent length are spread across several tasks.
    """
    with_tiebreaker = checkpoint(
        rows.withColumn("tie", F.monotonically_increasing_id())
    )
    return global_index(with_tiebreaker, ["source", "size", "lot", "tie"], "place")[0]


def _length_counts(ranked: DataFrame) -> DataFrame:
    aggregates = aliased_columns(documents="count(*)", first_place="min(place)")
    return ranked.groupBy("source", "size").agg(*aggregates)


def _allocate_quotas(
    counts: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Add ``target`` and full ``passes`` per source, and a ``quota`` of extra copies per length."""
    sizes = counts.groupBy("source").agg(
        *aliased_columns(source_size="sum(size * documents)")
    )
    source_weights = weights.groupBy(*aliased_columns(source="string(source)")).agg(
        *aliased_columns(weight="max(weight)")
    )
    sizes, weight_col = lookup_join(sizes, source_weights, source=F.col("source"))
    weight_sql = f"greatest(nanvl(double({weight_col}.weight), 0D), 0D) AS weight"
    sources = checkpoint(sizes.selectExpr("source", "source_size", weight_sql))
    counts, target_col = lookup_join(
        counts,
        allocate_source_targets(sources, budget_share, max_repeats),
        source=F.col("source"),
    )
    budgets = counts.selectExpr(
        f"* EXCEPT ({target_col})",
        f"{target_col}.source_size",
        f"{target_col}.target",
        f"int(bigint(round({target_col}.target)) DIV greatest({target_col}.source_size, 1)) AS passes",
        f"bigint(round({target_col}.target)) % greatest({target_col}.source_size, 1) AS remainder",
        f"shiftrightunsigned(xxhash64({seed}, source), 1) AS source_seed",
    )

    def add_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        quota = fit_budget(
            group["size"].to_numpy(),
            group["documents"].to_numpy(),
            group["remainder"][0].as_py(),
            np.random.default_rng(group["source_seed"][0].as_py()),
        )
        return group.append_column("quota", pa.array(quota))

    output_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*budgets.dtypes, ("quota", "bigint")]
    )
    return budgets.groupBy("source").applyInArrow(add_source_quotas, output_schema)


def _sampling_cutoffs(ranked: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the last sampled hash per source and length, and whether the next row ties with it."""
    boundaries = quotas.selectExpr(
        "*",
        "posexplode(array(first_place + quota - 1, first_place + quota)) AS (beyond, place)",
    )
    boundary_hashes = boundaries.join(ranked.select("place", "lot"), "place", "left")
    return (
        boundary_hashes.groupBy(
            "source", "size", "source_size", "target", "passes", "quota"
        )
        .agg(
            *aliased_columns(
                last_lot="max(lot) FILTER (WHERE beyond = 0 AND quota > 0)",
                next_lot="max(lot) FILTER (WHERE beyond = 1 AND quota < documents)",
            )
        )
        .selectExpr(
            "* EXCEPT (next_lot)", "(last_lot = next_lot) IS TRUE AS splits_repeats"
        )
    )
