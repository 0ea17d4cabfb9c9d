"""Window functions and folds over each team's games, including histories too large for one task.

No real team has that many games, but a placeholder team code can. Windows over such a history run
on chunks, each of which overlaps the previous one by the window's lookback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.values import aliased_columns
from chalkline.operators.ordered import OrderedGroups, over
from chalkline.operators.skew import SLICE, Transform
from chalkline.runtime import group_limit
from chalkline.schemas import GAME_ORDER, TEAM_KEY

CHUNK = "_stretch"


def apply_team_history_transforms(
    sides: DataFrame, *transforms: Transform
) -> DataFrame:
    """Apply transforms that look back over a team's games, with ``game_no`` available to each."""
    df = number_games(sides)
    for transform in transforms:
        df = transform(df)
    return df.drop("game_no", SLICE)


def number_games(sides: DataFrame, keys: Sequence[str] = TEAM_KEY) -> DataFrame:
    """Add a one-based ``game_no`` per team, and ``_slice`` if any team exceeds the task limit."""
    groups = OrderedGroups.of(sides, keys, GAME_ORDER).with_totals_before(_earlier="1")
    return groups.rows.selectExpr("* EXCEPT (_earlier)", "_earlier + 1 AS game_no")


def with_rolling_aggregates(
    sides: DataFrame, max_lag: int, min_lag: int, **aggregates: str
) -> DataFrame:
    """Add SQL aggregates from ``max_lag`` to ``min_lag`` games back; 0 is the current game."""
    frame = f"ROWS BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING"

    def add_aggregates(df: DataFrame, *extra_keys: str) -> DataFrame:
        window = over([*TEAM_KEY, *extra_keys], GAME_ORDER, frame)
        return df.select(
            "*",
            *aliased_columns(
                **{name: f"{sql} {window}" for name, sql in aggregates.items()}
            ),
        )

    if SLICE not in sides.columns:
        return add_aggregates(sides)
    return apply_in_overlapping_chunks(
        sides, lambda df: add_aggregates(df, CHUNK), overlap=max_lag
    )


def apply_in_overlapping_chunks(
    numbered_games: DataFrame, transform: Transform, overlap: int
) -> DataFrame:
    """Apply the transform to task-sized chunks, each including the previous ``overlap`` games."""
    chunk_size = max(group_limit(numbered_games.sparkSession), overlap)
    primary_chunk, last_chunk = (
        f"(game_no - 1 + {offset}) DIV {chunk_size}" for offset in (0, overlap)
    )
    replicated = numbered_games.selectExpr(
        "*", f"explode(sequence({primary_chunk}, {last_chunk})) AS {CHUNK}"
    )
    return transform(replicated).filter(f"{CHUNK} = {primary_chunk}").drop(CHUNK)
