"""Reshape between one row per game (``home_*`` and ``away_*`` columns) and one row per side."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from chalkline.functions.values import aliased_columns
from chalkline.schemas import SIDES

OPPOSITE = {"home": "away", "away": "home"}


def stack_sides(
    games: DataFrame,
    keep: Iterable[str],
    own: Iterable[str],
    opponent: Iterable[str] = (),
) -> DataFrame:
    """Unpivot to two rows per game in one scan: ``side``, ``own`` and ``opponent_*`` columns."""
    own, opponent = list(own), list(opponent)
    values = [
        value
        for side in SIDES
        for value in (
            f"'{side}'",
            *(f"{side}_{name}" for name in own),
            *(f"{OPPOSITE[side]}_{name}" for name in opponent),
        )
    ]
    names = ["side", *own, *(f"opponent_{name}" for name in opponent)]
    return games.selectExpr(
        *keep, f"stack(2, {', '.join(values)}) AS ({', '.join(names)})"
    )


def pivot_sides(
    sides: DataFrame, keep: Iterable[str], columns: Iterable[str]
) -> DataFrame:
    """Invert :func:`stack_sides`, grouping by ``keep`` columns that must match on both sides."""
    pivot_exprs = {
        f"{side}_{name}": f"max(IF(side = '{side}', {name}, NULL))"
        for name in columns
        for side in SIDES
    }
    return sides.groupBy(*keep).agg(*aliased_columns(**pivot_exprs))


def join_sides(games: DataFrame, sides: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add both sides' values to each game with one join; a side without a row gets nulls."""
    return games.join(pivot_sides(sides, ["game_id"], columns), "game_id", "left")


def prefix_columns(df: DataFrame, prefix: str, columns: Iterable[str]) -> DataFrame:
    """Rename the columns to ``<prefix>_<column>``."""
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in columns})
