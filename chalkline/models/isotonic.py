"""Per-group isotonic calibration; MLlib's isotonic regression fits only one curve at a time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.functions.values import aliased_columns
from chalkline.operators.skew import SLICE, dispatch_by_group_size, assign_range_slices
from chalkline.runtime import checkpoint_with_metric

_SLICES_PER_MERGE = 32


def recalibrate(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each group's win rate as a non-decreasing function of ``home_prob`` by least squares."""
    outcome_counts = forecasts.groupBy(*keys, "home_prob").agg(
        *aliased_columns(settled="count(*)", home_wins="count_if(home_win = 1)")
    )
    return dispatch_by_group_size(
        outcome_counts,
        keys,
        in_task=lambda groups: _pool_adjacent_violators(groups, keys).drop("block"),
        distributed=lambda groups: _pool_violators_across_slices(
            assign_range_slices(groups, [*keys, "home_prob"]), keys
        ),
    )


def _pool_violators_across_slices(
    outcome_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pool violators within each slice, then recursively pool the blocks of adjacent slices.

    Adjacent violators can be pooled in any order, so this is exact. The rates of a slice's blocks
    are distinct fractions, so ``n`` forecasts produce at most about ``n**(2/3)`` blocks.
    """
    pooled, max_slice = checkpoint_with_metric(
        _pool_adjacent_violators(outcome_counts, [*keys, SLICE]), f"max({SLICE})"
    )
    if max_slice == 0:
        return pooled.drop("block", SLICE)
    blocks = pooled.groupBy(*keys, "block").agg(
        *aliased_columns(
            settled="sum(settled)",
            home_wins="sum(home_wins)",
            **{SLICE: f"min({SLICE}) DIV {_SLICES_PER_MERGE}"},
        )
    )
    merged = _pool_violators_across_slices(
        blocks.withColumnRenamed("block", "home_prob"), keys
    )
    block_rates = merged.selectExpr(*keys, "home_prob AS block", "calibrated_prob")
    return (
        pooled.drop("calibrated_prob")
        .join(block_rates, [*keys, "block"])
        .drop("block", SLICE)
    )


def _pool_adjacent_violators(
    outcome_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each row's ``block``, identified by its lowest probability, and that block's win rate."""

    def pool_adjacent_violators(group: pa.Table) -> pa.Table:
        group = group.sort_by("home_prob")
        counts = zip(
            group["home_wins"].to_numpy().tolist(), group["settled"].to_numpy().tolist()
        )
        blocks: list[tuple[int, int, int]] = []
        for start, (wins, games) in enumerate(counts):
            while blocks and blocks[-1][1] * games >= wins * blocks[-1][2]:
                start, prev_wins, prev_games = blocks.pop()
                wins, games = wins + prev_wins, games + prev_games
            blocks.append((start, wins, games))
        starts, wins, games = np.array(blocks).T
        lengths = np.diff(starts, append=len(group))
        group = group.append_column(
            "block", group["home_prob"].take(starts.repeat(lengths))
        )
        return group.append_column("calibrated_prob", [(wins / games).repeat(lengths)])

    output_schema = outcome_counts.selectExpr(
        "*", "double(NULL) AS block", "double(NULL) AS calibrated_prob"
    ).schema
    return outcome_counts.groupBy(*keys).applyInArrow(
        pool_adjacent_violators, output_schema
    )
